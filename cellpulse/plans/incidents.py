"""Incident storage and Markdown export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.operators.cleaning import latest_per_key
from cellpulse.sources.lake import Lake, export_text_files

EXPORT_FOLDER = "incidents"
#: The table is stored by the first two digits of the incident's hash.
SHELF = "shelf"


def write_incident_reports(lake: Lake, rendered: DataFrame, export_root: str) -> DataFrame:
    """Upsert rendered reports into the incident table and export one file per incident.

    The table is keyed by the full 64-digit hash; findings sharing a hash keep
    the latest ``detected_at``, then the greatest ``finding_id``, so a retry
    changes no row and no file. Only reports that are new or replace a stored one
    are merged, each into its shelf of the table, and exported: files first, so that
    a run cut off in between writes them again. Returns one receipt per input finding.
    """
    rows = rendered.filter(F.col("report").isNotNull())
    order = [F.col("detected_at").desc_nulls_last(), F.col("finding_id").desc_nulls_last()]
    changed = latest_per_key(rows, ["incident_hash"], order)
    stored = lake.read("triage", "incidents")
    if stored is not None:
        held = stored.select("incident_hash", F.struct("detected_at", "finding_id").alias("held"))
        changed = (changed.join(held, "incident_hash", "left")
                          .filter(F.col("held").isNull() | (F.struct("detected_at", "finding_id") > F.col("held"))).drop("held"))
    changed = changed.withColumn(SHELF, F.substring("incident_hash", 1, 2)).checkpoint()
    if not changed.isEmpty():
        export_text_files(changed, f"{export_root.rstrip('/')}/{EXPORT_FOLDER}", "file_name", "report") \
            .agg(F.count(F.lit(1))).collect()
        lake.upsert(changed, "triage", "incidents", ["incident_hash"], day=SHELF, materialized=True)
    return rows.select(
        "finding_id", F.lit("written").alias("status"), "incident_id",
        F.concat(F.lit(EXPORT_FOLDER + "/"), F.col("file_name")).alias("path"), "severity")
