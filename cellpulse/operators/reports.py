"""Dashboard and saved-query reports over the gold tables.

Trailing-window reports keep ``event_date >= as_of - days`` (inclusive, no
upper bound). Means are exact and unweighted (a quiet cell counts as much as a
busy one), rounded half away from zero. The published reports multiply the
gold ``drop_rate_pct`` (already a percentage) by 100 again, so 5% shows as 500;
``true_percent=True`` reports the real percentage instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.numeric import mean_rounded, times_rounded
from cellpulse.operators.anomaly import _date

TRAILING_DAYS = 30


def trailing_days(daily: DataFrame, as_of, days: int = TRAILING_DAYS) -> DataFrame:
    """Rows with ``event_date >= as_of - days``."""
    return daily.filter(F.col("event_date") >= F.date_sub(_date(as_of), days))


def _drop_factor(true_percent: bool) -> int:
    return 1 if true_percent else 100


def cell_health_trend(health: DataFrame, as_of, days: int = TRAILING_DAYS,
                      true_percent: bool = False) -> DataFrame:
    """Each cell's daily null rate (%), drop rate and calls over the trailing window."""
    return (trailing_days(health, as_of, days).select(
                "event_date", "cell_tower_id",
                times_rounded("null_rate_duration", 100, 2).alias("null_rate_pct"),
                times_rounded("drop_rate_pct", _drop_factor(true_percent), 2).alias("drop_rate_pct"),
                "total_calls")
            .orderBy(F.col("event_date").desc(), F.col("null_rate_pct").desc(),
                     F.col("cell_tower_id").asc()))


def worst_cells(health: DataFrame, as_of, k: int = 10, days: int = TRAILING_DAYS,
                true_percent: bool = False) -> DataFrame:
    """The k cells with the highest mean daily null rate, with drop rate and call total."""
    return (trailing_days(health, as_of, days).groupBy("cell_tower_id").agg(
                mean_rounded("null_rate_duration", 2, factor=100).alias("avg_null_rate_pct"),
                mean_rounded("drop_rate_pct", 2, factor=_drop_factor(true_percent)).alias("avg_drop_rate_pct"),
                F.sum("total_calls").cast("long").alias("total_calls_30d"))
            .orderBy(F.col("avg_null_rate_pct").desc(), F.col("cell_tower_id").asc())
            .limit(k))


def top_cells_null_rate(health: DataFrame, as_of, k: int = 10, days: int = TRAILING_DAYS) -> DataFrame:
    """The k cells with the highest mean daily null rate and their call total."""
    return (trailing_days(health, as_of, days).groupBy("cell_tower_id").agg(
                mean_rounded("null_rate_duration", 2, factor=100).alias("avg_null_rate_pct"),
                F.sum("total_calls").cast("long").alias("total_calls_30d"))
            .orderBy(F.col("avg_null_rate_pct").desc(), F.col("cell_tower_id").asc())
            .limit(k))


def network_health_trend(health: DataFrame, as_of, days: int = TRAILING_DAYS,
                         true_percent: bool = False) -> DataFrame:
    """Network-wide daily mean null rate (%), mean drop rate and total calls."""
    return (trailing_days(health, as_of, days).groupBy("event_date").agg(
                mean_rounded("null_rate_duration", 2, factor=100).alias("null_rate_pct"),
                mean_rounded("drop_rate_pct", 2, factor=_drop_factor(true_percent)).alias("drop_rate_pct"),
                F.sum("total_calls").cast("long").alias("total_calls"))
            .orderBy("event_date"))


def _kpi_means():
    return [
        mean_rounded("avg_dl_throughput_mbps", 2).alias("dl_mbps"),
        mean_rounded("avg_ul_throughput_mbps", 2).alias("ul_mbps"),
        mean_rounded("avg_handover_success_rate", 2, factor=100).alias("handover_pct"),
        mean_rounded("avg_call_setup_success_rate", 2, factor=100).alias("call_setup_pct"),
    ]


def kpi_trend_by_technology(kpi_gold: DataFrame, as_of, days: int = TRAILING_DAYS) -> DataFrame:
    """Daily mean throughput, handover and call setup success (%) per technology."""
    return (trailing_days(kpi_gold, as_of, days).groupBy("event_date", "technology")
            .agg(*_kpi_means())
            .orderBy(F.col("event_date").desc(), F.col("technology").asc()))


def kpi_trend(kpi_gold: DataFrame, as_of, days: int = TRAILING_DAYS) -> DataFrame:
    """Daily means across technologies, computed from the cell rows directly."""
    return (trailing_days(kpi_gold, as_of, days).groupBy("event_date")
            .agg(*_kpi_means()).orderBy("event_date"))


def customer_experience_report(experience: DataFrame) -> DataFrame:
    """Daily subscribers, calls, mean duration and drop rate, by date."""
    return (experience.select("event_date", "active_subscribers", "total_calls",
                              "avg_call_duration_sec", "network_drop_rate_pct")
            .orderBy("event_date"))


def highest_null_rate_days(health: DataFrame, k: int = 10, newest_first: bool = False) -> DataFrame:
    """The k cell-days with the highest null rate (ties: earlier day, then cell id).

    ``newest_first`` gives the per-day variant: newest day first, then the
    highest null rate within the day.
    """
    if newest_first:
        order = [F.col("event_date").desc(), F.col("null_rate_duration").desc_nulls_last(),
                 F.col("cell_tower_id").asc()]
    else:
        order = [F.col("null_rate_duration").desc_nulls_last(), F.col("event_date").asc(),
                 F.col("cell_tower_id").asc()]
    return (health.select("event_date", "cell_tower_id", "total_calls", "null_rate_duration",
                          "drop_rate_pct", "avg_duration_sec")
            .orderBy(*order).limit(k))


def lowest_call_setup_days(kpi_gold: DataFrame, k: int = 10) -> DataFrame:
    """The k cell-technology-days with the lowest mean call setup success (NULLs first)."""
    return (kpi_gold.select("event_date", "cell_id", "technology", "avg_call_setup_success_rate",
                            "min_call_setup_success_rate", "avg_dl_throughput_mbps")
            .orderBy(F.col("avg_call_setup_success_rate").asc_nulls_first(),
                     F.col("event_date").asc_nulls_first(), F.col("cell_id").asc_nulls_first(),
                     F.col("technology").asc_nulls_first())
            .limit(k))
