"""Raw feed tables stored as one Parquet dataset per feed under a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Feed tables as they land, before any cleaning.
CDR = "cdr_records"
KPI = "kpi_readings"
TRAPS = "snmp_traps"
SUBSCRIBERS = "subscribers"
NOTES = "noc_notes"
TRANSCRIPTS = "call_transcripts"
REQUESTS = "anomaly_requests"
FINDINGS = "incident_findings"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` stored at ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
