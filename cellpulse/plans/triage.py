"""Triage in one job: detection, request bodies, validation, evidence, stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.operators import anomaly, triage
from cellpulse.sources.lake import Lake


def triage_detected(health: DataFrame, kpi_gold: DataFrame, notes: DataFrame, as_of) -> DataFrame:
    """Scored anomalies become request bodies, are validated and get their evidence.

    Each request is keyed by a hash of (metric, cell, technology) so its
    evidence joins back to the detector row without a driver-side loop.
    """
    requests = anomaly.anomalies_to_requests(anomaly.null_rate_anomalies(health, as_of),
                                             anomaly.call_setup_anomalies(kpi_gold, as_of))
    keyed = requests.withColumn("request_id", F.xxhash64("metric", "cell_id", "technology"))
    validated = triage.valid_requests(triage.validate_requests(keyed.select("request_id", "body")))
    evidence = triage.triage_evidence(validated, health, kpi_gold, notes)
    return keyed.select("request_id", "technology").join(evidence, "request_id", "inner")


def run_triage_batch(lake: Lake, health: DataFrame, kpi_gold: DataFrame, notes: DataFrame,
                     as_of) -> DataFrame:
    """Write the evidence table and summarise each anomaly's evidence."""
    lake.overwrite(triage_detected(health, kpi_gold, notes, as_of), "triage", "evidence")
    ev = lake.read("triage", "evidence")
    return ev.select(
        "metric", "cell_id", "technology", "severity",
        F.col("context").isNotNull().alias("context_found"),
        F.size("cdr_trend").cast("int").alias("cdr_trend_rows"),
        F.size("kpi_trend").cast("int").alias("kpi_trend_rows"),
        F.size("notes").cast("int").alias("note_matches"),
        "evidence_count")
