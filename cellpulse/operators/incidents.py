"""Markdown incident reports rendered from triage findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.dates import date_text, utc_date

FOOTER = "*Generated by automated triage*"


def incident_hash(cell_id: str = "cell_id", event_date: str = "event_date",
                  severity: str = "severity", hypothesis: str = "root_cause_hypothesis") -> Column:
    """Hex SHA-256 of cell, date ('' when NULL), severity and hypothesis joined by '|'.

    Deterministic, so a retried finding maps to the same incident.
    """
    return F.sha2(F.concat(F.col(cell_id), F.lit("|"), F.coalesce(F.col(event_date), F.lit("")),
                           F.lit("|"), F.col(severity), F.lit("|"), F.col(hypothesis)), 256)


def _utc_iso(ts: str) -> Column:
    micros = F.pmod(F.unix_micros(F.col(ts)), F.lit(86_400_000_000))
    secs = F.floor(micros / F.lit(1_000_000)).cast("int")
    clock = F.format_string("%02d:%02d:%02d", F.floor(secs / 3600).cast("int"),
                            F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60)))
    return F.concat(date_text(utc_date(ts)), F.lit("T"), clock, F.lit("Z"))


def render_incident_reports(findings: DataFrame) -> DataFrame:
    """One Markdown report per finding with an eight-character incident id.

    Confidence prints as a whole percent rounded half to even (0.125 gives 12%);
    an empty or NULL event date prints as N/A. A confidence or action list that is
    NULL, or a confidence that is no number, gives a NULL report.
    """
    h = incident_hash()
    inc = F.upper(F.substring(h, 1, 8))
    date_out = F.when(F.col("event_date").isNull() | (F.col("event_date") == ""), F.lit("N/A")) \
                .otherwise(F.col("event_date"))
    pct = F.bround(F.col("confidence").cast("string").try_cast("decimal(38,18)") * 100, 0).cast("long").cast("string")
    actions = F.array_join(F.transform("recommended_actions", lambda a: F.concat(F.lit("- [ ] "), a)), "\n")
    lines = [
        F.concat(F.lit("# "), F.col("severity"), F.lit(" Incident — "), F.col("cell_id"),
                 F.lit(" — "), F.col("_id")),
        F.lit(""),
        F.lit("| Field | Value |"),
        F.lit("|---|---|"),
        F.concat(F.lit("| **Incident ID** | "), F.col("_id"), F.lit(" |")),
        F.concat(F.lit("| **Severity** | "), F.col("severity"), F.lit(" |")),
        F.concat(F.lit("| **Cell** | "), F.col("cell_id"), F.lit(" |")),
        F.concat(F.lit("| **Event Date** | "), date_out, F.lit(" |")),
        F.concat(F.lit("| **Detected** | "), _utc_iso("detected_at"), F.lit(" |")),
        F.concat(F.lit("| **Confidence** | "), pct, F.lit("% |")),
        F.lit(""),
        F.lit("## Root Cause Hypothesis"),
        F.col("root_cause_hypothesis"),
        F.lit(""),
        F.lit("## Narrative"),
        F.col("narrative"),
        F.lit(""),
        F.lit("## Recommended Actions"),
        actions,
        F.lit(""),
        F.lit("---"),
        F.lit(FOOTER),
    ]
    parts = []
    for line in lines:
        parts.append(line)
        parts.append(F.lit("\n"))
    report = F.concat(*parts)
    return (findings.withColumn("_hash", h).withColumn("_id", inc)
                    .select("finding_id", F.col("_id").alias("incident_id"),
                            F.concat(F.lit("INCIDENT_"), F.col("_id"), F.lit(".md")).alias("file_name"),
                            report.alias("report"),
                            F.col("_hash").alias("incident_hash"), "severity", "detected_at"))
