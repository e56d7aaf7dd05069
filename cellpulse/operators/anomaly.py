"""Z-score anomaly detection over the daily gold tables.

Four scorers share one helper but differ in baseline, direction and cut-off:

* null-rate anomalies: latest day against the days before ``as_of``, both ways;
* call-setup anomalies: latest day per cell and technology, drops only;
* anomaly feed: every day against the cell's whole history, spikes only;
* P1 count and alert decision on top of the null-rate scores.

``z = (observed - mean) / stddev`` with the sample standard deviation; a key
with no baseline, a zero or NULL deviation, or a NULL observation is dropped.
Thresholds test the unrounded z; outputs are rounded half away from zero.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cellpulse.functions.dates import date_text
from cellpulse.functions.numeric import MEAN_SCALE, exact_mean, times_rounded

MIN_BASELINE_DAYS = 3
P1_SUBJECT = "[TELECOM P1] CDR Null Rate Anomaly Detected"
REARM_SECONDS = 86_400


def _date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, (_dt.date, _dt.datetime)):
        d = d.isoformat()[:10]
    return F.to_date(F.lit(str(d)))


def metric_baseline(daily: DataFrame, keys, metrics: dict[str, str], as_of,
                    min_days: int = MIN_BASELINE_DAYS, lookback_days: int | None = None) -> DataFrame:
    """Mean and sample deviation per key over daily rows before ``as_of``.

    ``metrics`` maps a metric column to an output suffix: ``mean_<s>`` and
    ``stddev_<s>`` are produced, unrounded. Keys need ``min_days`` rows;
    ``baseline_days`` counts them. ``lookback_days`` bounds the window when set.
    """
    d = _date(as_of)
    rows = daily.filter(F.col("event_date").isNotNull() & (F.col("event_date") < d))
    if lookback_days is not None:
        rows = rows.filter(F.col("event_date") >= F.date_sub(d, lookback_days))
    aggs = [F.count(F.lit(1)).alias("baseline_days")]
    for col, suffix in metrics.items():
        aggs.append(exact_mean(col).alias(f"mean_{suffix}"))
        aggs.append(F.stddev_samp(col).alias(f"stddev_{suffix}"))
    return rows.groupBy(*keys).agg(*aggs).filter(F.col("baseline_days") >= min_days)


def null_rate_baseline(health: DataFrame, as_of, min_days: int = MIN_BASELINE_DAYS,
                       lookback_days: int | None = None) -> DataFrame:
    """Per cell: baseline days, mean/stddev of daily null rate and of daily calls."""
    return metric_baseline(health, ["cell_tower_id"],
                           {"null_rate_duration": "null_rate", "total_calls": "total_calls"},
                           as_of, min_days, lookback_days)


def call_setup_baseline(kpi_gold: DataFrame, as_of, min_days: int = MIN_BASELINE_DAYS,
                        lookback_days: int | None = None) -> DataFrame:
    """Per cell and technology: baseline days, mean/stddev of daily call setup success."""
    return metric_baseline(kpi_gold, ["cell_id", "technology"],
                           {"avg_call_setup_success_rate": "cssr"}, as_of, min_days, lookback_days)


def latest_day(daily: DataFrame) -> DataFrame:
    """Rows on the table-wide latest non-NULL event_date (not the latest per cell).

    The maximum is a scalar subquery, so Catalyst can use it as a partition
    filter on a table stored by day.
    """
    newest = daily.agg(F.max("event_date")).scalar()
    return daily.filter(F.col("event_date") == newest)


def _z(observed: str, mean: str, std: str) -> Column:
    return (F.col(observed) - F.col(mean)) / F.nullif(F.col(std), F.lit(0.0))


def _scored_latest_null_rate(health: DataFrame, as_of, min_days: int,
                             lookback_days: int | None = None) -> DataFrame:
    base = null_rate_baseline(health, as_of, min_days, lookback_days)
    latest = latest_day(health).select("event_date", "cell_tower_id", "null_rate_duration",
                                       "total_calls", "drop_rate_pct")
    return (latest.join(base, "cell_tower_id", "inner")
                  .withColumn("_z", _z("null_rate_duration", "mean_null_rate", "stddev_null_rate"))
                  .filter(F.col("_z").isNotNull()))


def null_rate_anomalies(health: DataFrame, as_of, min_days: int = MIN_BASELINE_DAYS,
                        lookback_days: int | None = None) -> DataFrame:
    """Cells whose latest-day null rate deviates by |z| >= 2 from their baseline.

    Severity: P1 for |z| >= 5, P2 for >= 3, P3 otherwise. When ``as_of`` is the
    latest day it is excluded from its own baseline; a later ``as_of`` includes it.
    ``lookback_days`` limits the baseline to a trailing window (all history by default).
    """
    s = _scored_latest_null_rate(health, as_of, min_days, lookback_days)
    s = s.filter(F.abs(F.col("_z")) >= 2)
    az = F.abs(F.col("_z"))
    return (s.select(
                "event_date", "cell_tower_id",
                F.col("null_rate_duration").alias("observed_null_rate"),
                F.round("mean_null_rate", 4).alias("baseline_mean"),
                F.round("stddev_null_rate", 4).alias("baseline_stddev"),
                F.round("_z", 2).alias("z_score"),
                F.when(az >= 5, "P1").when(az >= 3, "P2").otherwise("P3").alias("severity"),
                "total_calls", "drop_rate_pct")
            .orderBy(F.col("z_score").desc(), F.col("cell_tower_id").asc()))


def p1_cell_count(health: DataFrame, as_of, min_days: int = MIN_BASELINE_DAYS) -> DataFrame:
    """One row: latest-day cells whose null-rate |z| reaches 5."""
    s = _scored_latest_null_rate(health, as_of, min_days)
    return s.agg(F.count_if(F.abs(F.col("_z")) >= 5).cast("long").alias("p1_count"))


def alert_decision(p1: DataFrame, last_fired, now) -> DataFrame:
    """Whether the daily P1 alert fires: P1 cells exist and 24 hours passed since the last fire.

    ``last_fired`` is a timestamp Column, a literal or None when it never fired.
    """
    now_c = F.to_timestamp(F.lit(str(now))) if not isinstance(now, Column) else now
    if last_fired is None:
        rearmed = F.lit(True)
    else:
        lf = last_fired if isinstance(last_fired, Column) else F.to_timestamp(F.lit(str(last_fired)))
        rearmed = lf.isNull() | ((F.unix_micros(now_c) - F.unix_micros(lf)) >= REARM_SECONDS * 1_000_000)
    fires = (F.col("p1_count") > 0) & rearmed
    return p1.select("p1_count", fires.alias("fires"),
                     F.when(fires, F.lit(P1_SUBJECT)).alias("subject"))


def call_setup_anomalies(kpi_gold: DataFrame, as_of, min_days: int = MIN_BASELINE_DAYS,
                         lookback_days: int | None = None) -> DataFrame:
    """Cell-technologies whose latest-day call setup success dropped by z <= -2.

    Severity: P1 for z <= -5, P2 for <= -3, P3 otherwise.
    """
    keys = ["cell_id", "technology"]
    base = call_setup_baseline(kpi_gold, as_of, min_days, lookback_days)
    latest = latest_day(kpi_gold.filter(F.col("event_date").isNotNull())).select(
        "event_date", "cell_id", "technology", "avg_call_setup_success_rate",
        "avg_dl_throughput_mbps", "peak_connected_users")
    s = (latest.join(base, keys, "inner")
               .withColumn("_z", _z("avg_call_setup_success_rate", "mean_cssr", "stddev_cssr"))
               .filter(F.col("_z").isNotNull() & (F.col("_z") <= -2)))
    z = F.col("_z")
    return (s.select(
                "event_date", "cell_id", "technology",
                F.col("avg_call_setup_success_rate").alias("observed_cssr"),
                F.round("mean_cssr", 4).alias("baseline_mean"),
                F.round(z, 2).alias("z_score"),
                F.when(z <= -5, "P1").when(z <= -3, "P2").otherwise("P3").alias("severity"),
                "avg_dl_throughput_mbps", "peak_connected_users")
            .orderBy(F.col("z_score").asc(), F.col("cell_id").asc(), F.col("technology").asc()))


def anomaly_feed(health: DataFrame, limit: int = 50) -> DataFrame:
    """The highest null-rate spikes of all cell-days, each against its cell's whole history.

    The history includes the scored day. Spikes only: z >= 3, P1 from z >= 5.
    One shuffle on the cell computes the statistics as window aggregates.
    """
    w = Window.partitionBy("cell_tower_id")
    x = F.col("null_rate_duration")
    total = F.sum(x.cast(DecimalType(28, MEAN_SCALE))).over(w).cast("double")
    n = F.count(x).over(w)
    mu = total / F.nullif(n, F.lit(0))
    sigma = F.stddev_samp(x).over(w)
    scored = health.select("event_date", "cell_tower_id", "null_rate_duration", "total_calls",
                           ((x - mu) / F.nullif(sigma, F.lit(0.0))).alias("_z"))
    spikes = scored.filter(F.col("_z") >= 3)
    return (spikes.select(
                "event_date", "cell_tower_id",
                times_rounded("null_rate_duration", 100, 2).alias("null_rate_pct"),
                F.round("_z", 2).alias("z_score"),
                "total_calls",
                F.when(F.col("_z") >= 5, "P1").otherwise("P2").alias("severity"))
            .orderBy(F.col("z_score").desc(), F.col("event_date").desc(), F.col("cell_tower_id").asc())
            .limit(limit))


# Metric names carried by anomaly events.
NULL_RATE_METRIC = "null_rate_duration"
CALL_SETUP_METRIC = "call_setup_success_rate"


def anomalies_to_requests(null_rate: DataFrame, call_setup: DataFrame) -> DataFrame:
    """Scored anomalies in the anomaly-event shape, with a JSON ``body`` for triage."""
    a = null_rate.select(
        F.col("cell_tower_id").alias("cell_id"), F.lit(None).cast("string").alias("technology"),
        F.lit(NULL_RATE_METRIC).alias("metric"), F.col("observed_null_rate").alias("value"),
        "z_score", date_text("event_date").alias("date"), "severity")
    b = call_setup.select(
        "cell_id", "technology", F.lit(CALL_SETUP_METRIC).alias("metric"),
        F.col("observed_cssr").alias("value"), "z_score",
        date_text("event_date").alias("date"), "severity")
    u = a.unionByName(b)
    body = F.to_json(F.struct("cell_id", "metric", "value", "z_score", "date", "severity"),
                     {"ignoreNullFields": "false"})
    return u.withColumn("body", body)
