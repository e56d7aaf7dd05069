"""Named jobs over a directory of raw feed tables.

Each job takes ``(spark, source_dir)``: it reads the raw tables it needs from
``source_dir`` and returns the result as a DataFrame (lazily, unless the job
has to write tables first). Scoring jobs use the extract's scoring date and
report jobs its report date; both can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import (anomaly, backtest, cleaning, customers, documents, incidents, neighbours, quality, reports, rollups,
                                 silence, traps, triage)
from cellpulse.plans import alerts, dashboard, refresh, silver
from cellpulse.plans import incidents as incident_plan
from cellpulse.plans import triage as triage_plan
from cellpulse.sources import raw
from cellpulse.sources.lake import Lake, new_run_root, shared_dir

# Scoring date of the detectors: the last event day of the March 2025 extract.
SCORING_DATE = "2025-03-30"
# Report date of the dashboards: the trailing 30 days end here.
REPORT_DATE = "2025-04-05"


def _silver_cdr(spark, source_dir) -> DataFrame:
    return silver.silver_cdr(raw.read_raw(spark, source_dir, raw.CDR))


def _silver_kpi(spark, source_dir) -> DataFrame:
    return silver.silver_kpi(raw.read_raw(spark, source_dir, raw.KPI))


def _health(spark, source_dir) -> DataFrame:
    """The daily health table, computed once and checkpointed.

    Scorers read it several times (baseline, latest day, its maximum); the
    checkpoint in the shared folder keeps the silver dedup from running again
    for each read. The table is small: one row per day and cell.
    """
    shared_dir(spark)
    return rollups.daily_network_health(_silver_cdr(spark, source_dir)).checkpoint()


def _kpi_gold(spark, source_dir) -> DataFrame:
    """The daily KPI table, computed once and checkpointed (one row per day, cell and technology)."""
    shared_dir(spark)
    return rollups.kpi_daily_performance(_silver_kpi(spark, source_dir)).checkpoint()


# -- gates and cleaning -------------------------------------------------------

def cdr_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Call records with all four mandatory fields present."""
    return quality.quality_gate(raw.read_raw(spark, source_dir, raw.CDR), quality.CDR_REQUIRED)


def kpi_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI readings with cell, timestamp text and technology present."""
    return quality.quality_gate(raw.read_raw(spark, source_dir, raw.KPI), quality.KPI_REQUIRED)


def pseudonymise_msisdn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily SHA-256 pseudonyms of caller and callee numbers."""
    cdr = raw.read_raw(spark, source_dir, raw.CDR)
    return cleaning.pseudonymise(cdr).select(
        "cdr_id", "start_timestamp", "caller_msisdn_hashed", "callee_msisdn_hashed")


def normalise_cdr_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration as int, volume as double, roaming flag as boolean."""
    cdr = raw.read_raw(spark, source_dir, raw.CDR)
    return cleaning.normalise_cdr_types(cdr).select(
        "cdr_id", "duration_sec", "data_volume_mb", "roaming_flag")


def derive_time_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTC event date and hour of each KPI reading's timestamp text."""
    kpi = raw.read_raw(spark, source_dir, raw.KPI)
    return cleaning.derive_time_parts(kpi).select(
        "cell_id", "timestamp", "technology", "event_date", "hour")


def round_kpi_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI rates to four places and throughputs to two."""
    kpi = raw.read_raw(spark, source_dir, raw.KPI)
    return cleaning.round_kpi(kpi).select(
        "cell_id", "timestamp", "technology", "handover_success_rate", "call_setup_success_rate",
        "dl_prb_utilization", "dl_throughput_mbps", "ul_throughput_mbps")


def dedup_cdr_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gated call records, one per cdr_id, latest landed version."""
    return cleaning.dedup_cdr(cdr_quality_gate(spark, source_dir))


def dedup_kpi_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gated KPI readings, one per (cell_id, timestamp text)."""
    return cleaning.dedup_kpi(kpi_quality_gate(spark, source_dir))


# -- gold ---------------------------------------------------------------------

def gold_network_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily network health per cell, computed (not stored)."""
    return _health(spark, source_dir)


def gold_kpi_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily KPI performance per cell and technology, computed (not stored)."""
    return _kpi_gold(spark, source_dir)


def gold_customer_experience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily customer experience, computed (not stored)."""
    return rollups.customer_experience_daily(_silver_cdr(spark, source_dir))


def cdr_daily_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver calls per day: calls, calls without duration, mean duration."""
    return rollups.cdr_daily_profile(_silver_cdr(spark, source_dir))


def kpi_daily_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver KPI readings per technology and day."""
    return rollups.kpi_daily_profile(_silver_kpi(spark, source_dir))


def kpi_records_by_technology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze KPI readings per technology."""
    return rollups.kpi_records_by_technology(raw.read_raw(spark, source_dir, raw.KPI))


def traps_by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze traps per severity, largest first."""
    return rollups.traps_by_severity(raw.read_raw(spark, source_dir, raw.TRAPS))


# -- anomaly detection --------------------------------------------------------

def cell_null_rate_baseline(spark: SparkSession, source_dir: str, as_of: str = SCORING_DATE) -> DataFrame:
    """Per-cell baseline of daily null rate and calls before the scoring date."""
    return anomaly.null_rate_baseline(_health(spark, source_dir), as_of)


def cell_call_setup_baseline(spark: SparkSession, source_dir: str, as_of: str = SCORING_DATE) -> DataFrame:
    """Per cell-technology baseline of daily call setup success."""
    return anomaly.call_setup_baseline(_kpi_gold(spark, source_dir), as_of)


def null_rate_anomalies(spark: SparkSession, source_dir: str, as_of: str = SCORING_DATE) -> DataFrame:
    """Latest-day null-rate anomalies, both directions."""
    return anomaly.null_rate_anomalies(_health(spark, source_dir), as_of)


def call_setup_anomalies(spark: SparkSession, source_dir: str, as_of: str = SCORING_DATE) -> DataFrame:
    """Latest-day call setup success drops."""
    return anomaly.call_setup_anomalies(_kpi_gold(spark, source_dir), as_of)


def anomaly_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 50 null-rate spikes over all cell-days."""
    return anomaly.anomaly_feed(_health(spark, source_dir))


def p1_cell_count(spark: SparkSession, source_dir: str, as_of: str = SCORING_DATE) -> DataFrame:
    """Latest-day P1 null-rate cells, as one row."""
    return anomaly.p1_cell_count(_health(spark, source_dir), as_of)


def anomalies_to_requests(spark: SparkSession, source_dir: str, as_of: str = SCORING_DATE) -> DataFrame:
    """Scored anomalies as triage request rows."""
    return anomaly.anomalies_to_requests(
        anomaly.null_rate_anomalies(_health(spark, source_dir), as_of),
        anomaly.call_setup_anomalies(_kpi_gold(spark, source_dir), as_of))


def null_rate_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The null-rate detector replayed on every day, beside the cells that engineers noted."""
    notes = documents.parse_noc_notes(raw.read_raw(spark, source_dir, raw.NOTES))
    return backtest.null_rate_backtest(_health(spark, source_dir), notes)


# -- reports ------------------------------------------------------------------

def cell_health_trend(spark: SparkSession, source_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Per-cell daily health over the trailing 30 days."""
    return reports.cell_health_trend(_health(spark, source_dir), as_of)


def worst_cells(spark: SparkSession, source_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Ten cells with the highest mean daily null rate."""
    return reports.worst_cells(_health(spark, source_dir), as_of)


def top_cells_null_rate(spark: SparkSession, source_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Ten cells with the highest mean daily null rate, with call totals."""
    return reports.top_cells_null_rate(_health(spark, source_dir), as_of)


def network_health_trend(spark: SparkSession, source_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Network-wide daily health over the trailing 30 days."""
    return reports.network_health_trend(_health(spark, source_dir), as_of)


def kpi_trend_by_technology(spark: SparkSession, source_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Daily radio means per technology over the trailing 30 days."""
    return reports.kpi_trend_by_technology(_kpi_gold(spark, source_dir), as_of)


def kpi_trend(spark: SparkSession, source_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Daily radio means across technologies over the trailing 30 days."""
    return reports.kpi_trend(_kpi_gold(spark, source_dir), as_of)


def customer_experience_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily customer-experience summary."""
    return reports.customer_experience_report(gold_customer_experience(spark, source_dir))


def highest_null_rate_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten cell-days with the highest null rate."""
    return reports.highest_null_rate_days(_health(spark, source_dir))


def lowest_call_setup_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten cell-technology-days with the lowest call setup success."""
    return reports.lowest_call_setup_days(_kpi_gold(spark, source_dir))


# -- persisted silver and gold ------------------------------------------------

# Run time stamped on quarantined rows by the jobs below (UTC).
RUN_TIME = "2025-03-31T06:00:00Z"
# Evaluation time of the daily alert (UTC).
ALERT_TIME = "2025-03-31T08:30:00Z"


def _lake(spark, name):
    return Lake(spark, new_run_root(spark, name))


def silver_cdr_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine, pseudonymise, dedup and upsert the call records; the stored silver table."""
    lake = _lake(spark, "silver-cdr")
    return refresh.refresh_silver_cdr(lake, raw.read_raw(spark, source_dir, raw.CDR), RUN_TIME)


def silver_kpi_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine, round, dedup and upsert the KPI readings; the stored silver table."""
    lake = _lake(spark, "silver-kpi")
    return refresh.refresh_silver_kpi(lake, raw.read_raw(spark, source_dir, raw.KPI))


def quarantine_cdr_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine after two runs over the same input: distinct rejects stored once."""
    lake = _lake(spark, "quarantine-cdr")
    cdr = raw.read_raw(spark, source_dir, raw.CDR)
    refresh.quarantine_rejects(lake, cdr, quality.CDR_REQUIRED, "cdr", RUN_TIME)
    refresh.quarantine_rejects(lake, cdr, quality.CDR_REQUIRED, "cdr", "2025-04-01T06:00:00Z")
    return lake.read("quarantine", "cdr")


def quarantine_kpi_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI quarantine after two runs over the same input."""
    lake = _lake(spark, "quarantine-kpi")
    kpi = raw.read_raw(spark, source_dir, raw.KPI)
    refresh.quarantine_rejects(lake, kpi, quality.KPI_REQUIRED, "kpi")
    refresh.quarantine_rejects(lake, kpi, quality.KPI_REQUIRED, "kpi")
    return lake.read("quarantine", "kpi")


def tag_pii_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags of the stored silver call table, read back from storage."""
    return refresh.column_tags(silver_cdr_refresh(spark, source_dir))


def silver_invariant_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver no larger than bronze; hashed numbers are 64 hex digits."""
    bronze = raw.read_raw(spark, source_dir, raw.CDR)
    return quality.silver_invariants(bronze, silver_cdr_refresh(spark, source_dir))


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Call-record rows at each layer: bronze, passed, quarantined, silver, gold."""
    bronze = raw.read_raw(spark, source_dir, raw.CDR)
    s = silver.silver_cdr(bronze)
    stages = [
        ("bronze", bronze),
        ("passed", quality.quality_gate(bronze, quality.CDR_REQUIRED)),
        ("quarantined", quality.rejected_rows(bronze, quality.CDR_REQUIRED)),
        ("silver", s),
        ("gold", rollups.daily_network_health(s)),
    ]
    out = None
    for name, df in stages:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def _gold_refresh(spark, source_dir, table):
    lake = _lake(spark, "gold")
    if table == refresh.GOLD_KPI:
        refresh.refresh_silver_kpi(lake, raw.read_raw(spark, source_dir, raw.KPI))
    else:
        refresh.refresh_silver_cdr(lake, raw.read_raw(spark, source_dir, raw.CDR), RUN_TIME)
    return refresh.refresh_gold(lake, [table])[table]


def gold_network_health_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored daily network-health table after a full rebuild from stored silver."""
    return _gold_refresh(spark, source_dir, refresh.GOLD_HEALTH)


def gold_kpi_performance_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored daily KPI performance table after a full rebuild from stored silver."""
    return _gold_refresh(spark, source_dir, refresh.GOLD_KPI)


def gold_customer_experience_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored daily customer-experience table after a full rebuild from stored silver."""
    return _gold_refresh(spark, source_dir, refresh.GOLD_EXPERIENCE)


def bronze_customers_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest version of every subscriber."""
    return customers.latest_customers(raw.read_raw(spark, source_dir, raw.SUBSCRIBERS))


def gold_segment_experience_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored daily experience table per customer segment and home region."""
    return refresh.refresh_segment_experience(_lake(spark, "gold"), raw.read_raw(spark, source_dir, raw.CDR),
                                              raw.read_raw(spark, source_dir, raw.SUBSCRIBERS))


def silver_customers_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored history of every subscriber's plan, segment, region and status."""
    return refresh.refresh_silver_customers(_lake(spark, "silver-customers"), raw.read_raw(spark, source_dir, raw.SUBSCRIBERS))


def silver_transcripts_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored transcript table without phone numbers."""
    return refresh.refresh_silver_transcripts(_lake(spark, "silver-transcripts"), raw.read_raw(spark, source_dir, raw.TRANSCRIPTS))


def cluster_gold_by_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    """The health table stored by day with rows in cell order, read back."""
    lake = _lake(spark, "cluster")
    return refresh.cluster_health_by_cell(lake, _health(spark, source_dir))


def dashboard_refresh(spark: SparkSession, source_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Write the four dashboard datasets; (dataset, rows)."""
    lake = _lake(spark, "dashboard")
    return dashboard.refresh_dashboard(spark, lake, _health(spark, source_dir),
                                       _kpi_gold(spark, source_dir), as_of)


def alert_decision(spark: SparkSession, source_dir: str, as_of: str = SCORING_DATE,
                   now: str = ALERT_TIME) -> DataFrame:
    """Whether the daily P1 alert fires now, with an empty alert history."""
    lake = _lake(spark, "alerts")
    return alerts.evaluate_alert(spark, lake, p1_cell_count(spark, source_dir, as_of), now)


# -- notes and transcripts ----------------------------------------------------

# Keywords searched in the operations notes by the search job.
SEARCH_KEYWORDS = ("congestion", "Fibre cut", "CELL_000087", "")


def parse_noc_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded notes with file name, folder date, incident id and headers."""
    notes = raw.read_raw(spark, source_dir, raw.NOTES)
    return documents.parse_noc_notes(notes).select(
        "path", "raw_text", "file_name", "file_date", "incident_id", "engineer", "region", "devices")


def parse_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded transcripts with file name, folder date, call id and size."""
    files = raw.read_raw(spark, source_dir, raw.TRANSCRIPTS)
    return documents.parse_transcripts(files).select(
        "path", "raw_text", "file_name", "file_date", "call_id", "file_size_bytes")


def note_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five notes by date with a 150-character preview."""
    return documents.note_preview(parse_noc_notes(spark, source_dir))


def transcript_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five transcripts by date with a 200-character preview."""
    return documents.transcript_preview(parse_transcripts(spark, source_dir))


def sample_subscriber_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any three customer rows, as a spot check."""
    return raw.read_raw(spark, source_dir, raw.SUBSCRIBERS).limit(3)


def _notes(spark, source_dir):
    return documents.searchable_notes(raw.read_raw(spark, source_dir, raw.NOTES))


def search_noc_notes(spark: SparkSession, source_dir: str, keywords=SEARCH_KEYWORDS) -> DataFrame:
    """The first three notes containing each keyword, case-insensitively."""
    kw = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    return documents.search_notes(_notes(spark, source_dir), kw)


# -- triage -------------------------------------------------------------------

def _valid(spark, source_dir):
    return triage.valid_requests(validate_anomaly_requests(spark, source_dir))


def validate_anomaly_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated anomaly events with typed fields."""
    return triage.validate_requests(raw.read_raw(spark, source_dir, raw.REQUESTS))


def anomaly_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid request's cell-day health row, or an error."""
    return triage.anomaly_context(_valid(spark, source_dir), _health(spark, source_dir))


def cdr_cell_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest five health rows of each requested cell."""
    return triage.cdr_cell_trend(_valid(spark, source_dir), _health(spark, source_dir))


def kpi_cell_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest five KPI rows of each requested cell."""
    return triage.kpi_cell_trend(_valid(spark, source_dir), _kpi_gold(spark, source_dir))


def triage_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Context, trends and notes for every valid request, with an evidence count."""
    return triage.triage_evidence(_valid(spark, source_dir), _health(spark, source_dir),
                                  _kpi_gold(spark, source_dir), _notes(spark, source_dir))


def trap_storm_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices and hours with unusually many traps."""
    return traps.trap_storms(raw.read_raw(spark, source_dir, raw.TRAPS))


def link_outage_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link outages per device with the calls that began on its cell meanwhile."""
    outages = traps.link_outages(raw.read_raw(spark, source_dir, raw.TRAPS))
    shared_dir(spark)
    return traps.outage_impact(outages.checkpoint(), _silver_cdr(spark, source_dir))


def cell_reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches without radio readings per cell, with the calls it still carried."""
    return silence.reporting_gaps(raw.read_raw(spark, source_dir, raw.KPI), _silver_cdr(spark, source_dir))


def anomaly_neighbourhood(spark: SparkSession, source_dir: str, as_of: str = SCORING_DATE) -> DataFrame:
    """Null-rate anomalies beside the null rates of the cells around them."""
    health = _health(spark, source_dir)
    anomalies = anomaly.null_rate_anomalies(health, as_of).checkpoint()
    return neighbours.anomaly_neighbourhood(anomalies, health, neighbours.cell_moves(_silver_cdr(spark, source_dir)))


def triage_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every posted anomaly with its retries and the first finding that answers it."""
    return triage.triage_backlog(raw.read_raw(spark, source_dir, raw.REQUESTS), raw.read_raw(spark, source_dir, raw.FINDINGS))


def triage_evidence_traps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The evidence of every valid request, device traps included."""
    return triage.add_traps(triage_evidence(spark, source_dir), raw.read_raw(spark, source_dir, raw.TRAPS))


def audit_incident_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every finding checked against the triage rules and the evidence in the lake."""
    return triage.audit_findings(raw.read_raw(spark, source_dir, raw.FINDINGS), _health(spark, source_dir),
                                 _kpi_gold(spark, source_dir), _notes(spark, source_dir))


def triage_batch(spark: SparkSession, source_dir: str, as_of: str = SCORING_DATE) -> DataFrame:
    """Detection through stored evidence in one job."""
    lake = _lake(spark, "triage")
    return triage_plan.run_triage_batch(lake, _health(spark, source_dir), _kpi_gold(spark, source_dir),
                                        _notes(spark, source_dir), as_of)


def render_incident_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """A Markdown report per finding."""
    findings = raw.read_raw(spark, source_dir, raw.FINDINGS)
    return incidents.render_incident_reports(findings).select(
        "finding_id", "incident_id", "file_name", "report")


def write_incident_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and export the reports twice (a retry), returning receipts of the second write."""
    lake = _lake(spark, "incidents")
    rendered = incidents.render_incident_reports(raw.read_raw(spark, source_dir, raw.FINDINGS))
    export_root = f"{lake.root}/export"
    incident_plan.write_incident_reports(lake, rendered, export_root)
    return incident_plan.write_incident_reports(lake, rendered, export_root)
