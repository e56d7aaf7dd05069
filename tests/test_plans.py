"""Plan checks: no Python evaluation in query plans, every window partitioned, pruning on dates."""

from __future__ import annotations

import re

import pytest

from cellpulse.plans import jobs

LAZY_JOBS = ["null_rate_anomalies", "call_setup_anomalies", "anomaly_feed", "worst_cells", "kpi_trend",
             "cell_health_trend", "dedup_cdr_by_key", "dedup_kpi_by_key", "validate_anomaly_requests",
             "triage_evidence", "search_noc_notes", "render_incident_reports", "parse_noc_notes",
             "gold_customer_experience", "cdr_cell_trend", "kpi_cell_trend"]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_partitioned_windows(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not re.search(r"EvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)
    specs = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    for spec in specs:
        assert spec.strip(), "window without a partition key"
    if name.startswith("dedup"):
        assert specs and "WindowGroupLimit" in plan


def test_raw_scan_prunes_columns_and_pushes_gate(spark, sf0001):
    plan = _plan(jobs.cdr_quality_gate(spark, sf0001).select("cdr_id"))
    assert "IsNotNull(cdr_id)" in plan and "IsNotNull(cell_tower_id)" in plan


def test_trend_over_stored_gold_prunes_days(spark, sf0001):
    from cellpulse.operators import reports
    from cellpulse.plans import refresh
    from cellpulse.sources import raw
    from cellpulse.sources.lake import Lake, new_run_root
    lake = Lake(spark, new_run_root(spark, "plans"))
    refresh.refresh_silver_cdr(lake, raw.read_raw(spark, sf0001, raw.CDR), "2025-03-31T06:00:00Z")
    health = refresh.refresh_gold(lake, [refresh.GOLD_HEALTH])[refresh.GOLD_HEALTH]
    plan = _plan(reports.cell_health_trend(health, "2025-04-05"))
    assert re.search(r"PartitionFilters: \[[^\]]*event_date[^\]]*>= 2025-03-06", plan)
