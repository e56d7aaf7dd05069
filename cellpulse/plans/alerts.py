"""The daily P1 alert with a history of when it fired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import anomaly
from cellpulse.sources.lake import Lake


def evaluate_alert(spark: SparkSession, lake: Lake, p1: DataFrame, now) -> DataFrame:
    """Decide whether the alert fires and record the fire time in the history when it does.

    The decision is one row; it is materialised before the history is
    appended, so the returned frame does not re-read the updated history.
    """
    history = lake.read("alerts", "history")
    last = None
    if history is not None:
        last = history.agg(F.max("fired_at")).scalar()
    decision = anomaly.alert_decision(p1, last, now).checkpoint()
    fired = decision.filter(F.col("fires")).select(
        F.to_timestamp(F.lit(str(now))).alias("fired_at"), "p1_count", "subject")
    if not fired.isEmpty():
        fired.write.mode("append").parquet(lake.path("alerts", "history"))
    return decision
