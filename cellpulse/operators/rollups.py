"""Daily rollups (gold) and profiles of the silver and bronze tables.

Every rollup is a single ``groupBy`` whose partial aggregation runs map-side,
so a hot cell (one cell carries a tenth of all calls) is reduced to one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.numeric import count_where, mean_rounded, ratio_rounded


def daily_network_health(silver_cdr: DataFrame) -> DataFrame:
    """Eight call measures per (event_date, cell_tower_id).

    ``drop_rate_pct`` is a percentage; ``null_rate_duration`` a 0-1 fraction and
    the anomaly signal. 'Rows where' counts are NULL when the tested column is
    NULL on every row of the group.
    """
    agg = silver_cdr.groupBy("event_date", "cell_tower_id").agg(
        F.count(F.lit(1)).alias("total_calls"),
        count_where(F.col("disconnect_reason") == "CONGESTION").alias("congestion_drops"),
        mean_rounded("duration_sec", 1).alias("avg_duration_sec"),
        F.count_if(F.col("duration_sec").isNull()).alias("_null_durations"),
        count_where(F.col("roaming_flag")).alias("roaming_calls"),
        mean_rounded("data_volume_mb", 3).alias("avg_data_volume_mb"),
        F.count_distinct("call_type").alias("distinct_call_types"),
    )
    return agg.select(
        "event_date", "cell_tower_id", "total_calls", "congestion_drops",
        ratio_rounded("congestion_drops", "total_calls", 2, 100).alias("drop_rate_pct"),
        "avg_duration_sec",
        ratio_rounded("_null_durations", "total_calls", 4).alias("null_rate_duration"),
        "roaming_calls", "avg_data_volume_mb", "distinct_call_types",
    )


def kpi_daily_performance(silver_kpi: DataFrame) -> DataFrame:
    """Eight radio measures per (event_date, cell_id, technology); NULL dates form a group."""
    return silver_kpi.groupBy("event_date", "cell_id", "technology").agg(
        mean_rounded("dl_throughput_mbps", 2).alias("avg_dl_throughput_mbps"),
        mean_rounded("ul_throughput_mbps", 2).alias("avg_ul_throughput_mbps"),
        mean_rounded("handover_success_rate", 4).alias("avg_handover_success_rate"),
        mean_rounded("call_setup_success_rate", 4).alias("avg_call_setup_success_rate"),
        F.round(F.min("call_setup_success_rate"), 4).alias("min_call_setup_success_rate"),
        mean_rounded("dl_prb_utilization", 4).alias("avg_prb_utilization"),
        mean_rounded("interference_level_dbm", 2).alias("avg_interference_dbm"),
        F.max("rrc_connected_users").cast("long").alias("peak_connected_users"),
    )


def customer_experience_daily(silver_cdr: DataFrame) -> DataFrame:
    """Subscribers, calls, duration, drop rate, roaming and call-type counts per day.

    ``active_subscribers`` is an exact distinct count of caller pseudonyms; Spark
    plans it as a shuffle on (day, pseudonym) first, so one day never lands in a
    single task as raw rows.
    """
    agg = silver_cdr.groupBy("event_date").agg(
        F.count_distinct("caller_msisdn_hashed").alias("active_subscribers"),
        F.count(F.lit(1)).alias("total_calls"),
        mean_rounded("duration_sec", 1).alias("avg_call_duration_sec"),
        count_where(F.col("disconnect_reason") == "CONGESTION").alias("_congestion"),
        count_where(F.col("roaming_flag")).alias("roaming_calls"),
        mean_rounded("data_volume_mb", 3).alias("avg_data_volume_mb"),
        count_where(F.col("call_type") == "VOICE").alias("voice_calls"),
        count_where(F.col("call_type") == "DATA").alias("data_sessions"),
        count_where(F.col("call_type") == "SMS").alias("sms_count"),
    )
    return agg.select(
        "event_date", "active_subscribers", "total_calls", "avg_call_duration_sec",
        ratio_rounded("_congestion", "total_calls", 2, 100).alias("network_drop_rate_pct"),
        "roaming_calls", "avg_data_volume_mb", "voice_calls", "data_sessions", "sms_count",
    )


def cdr_daily_profile(silver_cdr: DataFrame) -> DataFrame:
    """Calls, calls without duration and mean duration per event day."""
    return (silver_cdr.groupBy("event_date").agg(
                F.count(F.lit(1)).alias("total_calls"),
                F.count_if(F.col("duration_sec").isNull()).alias("null_duration"),
                mean_rounded("duration_sec", 1).alias("avg_duration_sec"))
            .orderBy("event_date"))


def kpi_daily_profile(silver_kpi: DataFrame) -> DataFrame:
    """Readings, mean handover and mean call setup success per technology and day."""
    return (silver_kpi.groupBy("technology", "event_date").agg(
                F.count(F.lit(1)).alias("readings"),
                mean_rounded("handover_success_rate", 4).alias("avg_handover"),
                mean_rounded("call_setup_success_rate", 4).alias("avg_cssr"))
            .orderBy(F.col("technology").asc_nulls_first(), F.col("event_date").asc_nulls_first()))


def kpi_records_by_technology(bronze_kpi: DataFrame) -> DataFrame:
    """Bronze KPI readings per technology text (NULL is its own group)."""
    return bronze_kpi.groupBy("technology").agg(F.count(F.lit(1)).alias("records"))


def traps_by_severity(bronze_snmp: DataFrame) -> DataFrame:
    """Bronze traps per severity text as given, largest first."""
    return (bronze_snmp.groupBy("severity").agg(F.count(F.lit(1)).alias("trap_count"))
            .orderBy(F.col("trap_count").desc(), F.col("severity").asc_nulls_first()))
