"""Triage evidence is exactly the component lookups assembled per request."""

from __future__ import annotations

from cellpulse.operators import documents, triage
from cellpulse.plans import jobs
from cellpulse.sources import raw


def test_evidence_equals_its_parts(spark, sf001):
    health = jobs.gold_network_health(spark, sf001)
    kpi = jobs.gold_kpi_performance(spark, sf001)
    notes = documents.searchable_notes(raw.read_raw(spark, sf001, raw.NOTES))
    valid = triage.valid_requests(triage.validate_requests(raw.read_raw(spark, sf001, raw.REQUESTS)))
    evidence = {r["request_id"]: r for r in triage.triage_evidence(valid, health, kpi, notes).collect()}
    ctx = {r["request_id"]: r for r in triage.anomaly_context(valid, health).collect()}
    cdr = {}
    for r in triage.cdr_cell_trend(valid, health).orderBy("cell_id", "rank").collect():
        cdr.setdefault(r["cell_id"], []).append(tuple(r)[2:])
    kpi_rows = {}
    for r in triage.kpi_cell_trend(valid, kpi).orderBy("cell_id", "rank").collect():
        kpi_rows.setdefault(r["cell_id"], []).append(tuple(r)[2:])
    cells = spark.createDataFrame([(c,) for c in {e["cell_id"] for e in evidence.values() if e["cell_id"]}],
                                  "keyword string")
    found = {}
    for r in documents.search_notes(notes, cells).orderBy("keyword", "rank").collect():
        if r["rank"] is not None:
            found.setdefault(r["keyword"], []).append((r["file"], r["excerpt"]))
    assert set(evidence) == set(ctx) and evidence
    for rid, e in evidence.items():
        c = ctx[rid]
        assert e["context_error"] == c["error"]
        if c["error"] is None:
            assert tuple(e["context"]) == tuple(c)[3:10]
        else:
            assert e["context"] is None
        assert [tuple(x) for x in e["cdr_trend"]] == cdr.get(e["cell_id"], [])
        assert [tuple(x) for x in e["kpi_trend"]] == kpi_rows.get(e["cell_id"], [])
        assert [tuple(x) for x in e["notes"]] == found.get(e["cell_id"], [])
        parts = [e["context"] is not None, bool(e["cdr_trend"]), bool(e["kpi_trend"]), bool(e["notes"])]
        assert e["evidence_count"] == sum(parts)
        assert e["enough_evidence"] == (sum(parts) >= 2)
