"""Traps, masked transcripts, segments and finding rules on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

from pyspark.sql import functions as F

from cellpulse.operators import backtest, documents, traps, triage
from cellpulse.plans import jobs
from cellpulse.sources import raw

TRAPS = "trap_id string, device_id string, cell_id string, event_time string, trap_type string, severity string"
CALLS = "cell_tower_id string, start_timestamp timestamp, duration_sec int, disconnect_reason string"


def at(text):
    return dt.datetime.fromisoformat(text)


def test_outages_open_once_and_close_at_the_next_link_up(spark):
    rows = [("t1", "D1", "C1", "2025-03-01T10:00:00.1Z", "LINK_DOWN", "x"), ("t2", "D1", None, "2025-03-01T10:05:00.1Z", "LINK_DOWN", "x"),
            ("t3", "D1", None, "2025-03-02T00:00:10", "LINK_UP", "x"), ("t4", "D1", None, "2025-03-02T00:00:11", "LINK_UP", "x"),
            ("t5", "D1", None, "2025-03-03T09:30:00", "LINK_DOWN", "x"), ("t5", "D1", None, "2025-03-03T09:30:00", "LINK_DOWN", "x"),
            ("t6", "D1", None, "no time", "LINK_UP", "x"), ("t7", "D2", None, "2025-03-01T00:00:00Z", "LINK_DOWN", "x"),
            ("t8", "D1", "C0", "2025-03-01T10:01:00Z", "CPU_HIGH", "x")]
    calls = [("C1", at(t), d, r) for t, d, r in [
        ("2025-03-01 09:59:59", 1, "NORMAL"), ("2025-03-01 10:00:00", None, "NORMAL"), ("2025-03-01 17:00:00", 5, "CONGESTION"),
        ("2025-03-02 00:00:09", 5, None), ("2025-03-02 00:00:10", 5, None), ("2025-03-03 09:29:00", 5, None), ("2025-04-03 09:31:00", None, None)]]
    found = traps.outage_impact(traps.link_outages(spark.createDataFrame(rows, TRAPS)), spark.createDataFrame(calls, CALLS))
    assert {r.trap_id: tuple(r)[1:] for r in found.collect()} == {
        "t1": ("D1", "C1", at("2025-03-01 10:00:00"), at("2025-03-02 00:00:10"), 2, 3, 1, 1),
        "t5": ("D1", "C1", at("2025-03-03 09:30:00"), None, 1, 1, 1, 0),
        "t7": ("D2", None, at("2025-03-01 00:00:00"), None, 1, None, None, None)}


def test_outages_of_a_device_never_overlap(spark, data_root):
    found = traps.link_outages(raw.read_raw(spark, os.path.join(data_root, "sf0.1"), raw.TRAPS)).orderBy("device_id", "started_at", "ended_at").collect()
    for one, other in zip(found, found[1:]):
        assert one.device_id != other.device_id or one.ended_at <= other.started_at


def test_later_days_never_change_a_backtested_day(spark, sf001):
    health = jobs.gold_network_health(spark, sf001)
    notes = documents.parse_noc_notes(raw.read_raw(spark, sf001, raw.NOTES))
    whole = backtest.null_rate_backtest(health, notes).filter("event_date <= '2025-03-20'")
    part = backtest.null_rate_backtest(health.filter("event_date <= '2025-03-20'"), notes.filter("file_date <= '2025-03-20'"))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, part.collect()))


def test_an_even_history_scores_nothing(spark):
    rows = [(dt.date(2025, 3, day), "C", rate) for day, rate in enumerate([0.1, 0.1, 0.1, 0.9, 0.1], 1)]
    found = backtest.scored_days(spark.createDataFrame(rows, "event_date date, cell_tower_id string, null_rate_duration double")).orderBy("event_date")
    assert [r.z is not None for r in found.collect()] == [False, False, False, False, True]


def test_transcripts_lose_their_numbers_and_keep_pseudonyms(spark):
    texts = ["CUSTOMER: +15551234567, again +15551234567 or +1666000.\r\nAGENT: +4930123456 \U0001F600", "+1234567 +1234567890123456", "none"]
    rows = [(f"landing/transcripts/{day}/transcript_CALL-000000001.txt", len(t), bytearray(t.encode())) for t, day in zip(texts, ["2025-03-05"] * 3)]
    rows.append(("landing/transcripts/transcript_CALL-000000002.txt", 12, bytearray(b"+15551234567")))
    parsed = documents.parse_transcripts(spark.createDataFrame(rows, "path string, length long, content binary"))
    found = [tuple(r)[3:] for r in documents.mask_transcripts(parsed).collect()]
    digest = lambda number: hashlib.sha256(f"{number}2025-03-05".encode()).hexdigest()
    assert found == [("CUSTOMER: [phone], again [phone] or +1666000.\r\nAGENT: [phone] \U0001F600", [digest("+15551234567"), digest("+4930123456")]),
                     (texts[1], []), ("none", []), ("[phone]", None)]


def test_stored_transcripts_hold_no_number_and_match_the_calls(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    stored = jobs.silver_transcripts_refresh(spark, folder)
    assert not any(re.search(r"\+\d{8}", str(tuple(r))) for r in stored.collect())
    numbers = stored.select("file_date", F.explode("numbers_hashed").alias("hashed"))
    cdr = jobs.pseudonymise_msisdn(spark, folder).select(F.col("caller_msisdn_hashed").alias("hashed"))
    assert numbers.join(cdr, "hashed", "left_semi").count() > 0


def test_segments_add_up_to_the_daily_calls(spark, sf001):
    total = lambda df: {r[0]: r[1] for r in df.groupBy("event_date").agg(F.sum("total_calls")).collect()}
    assert total(jobs.gold_segment_experience_refresh(spark, sf001)) == total(jobs.gold_customer_experience(spark, sf001))


def test_trap_evidence_matches_a_plain_search(spark, sf001):
    rows = {r.trap_id: r for r in raw.read_raw(spark, sf001, raw.TRAPS).collect()}
    cells: dict[str, set] = {}
    for r in rows.values():
        cells.setdefault(r.device_id, set()).add(r.cell_id)
    storms = {(r.device_id, r.hour_start.strftime("%Y-%m-%dT%H")) for r in jobs.trap_storm_devices(spark, sf001).collect()}
    evidence = {r.request_id: r for r in jobs.triage_evidence(spark, sf001).collect()}
    found = jobs.triage_evidence_traps(spark, sf001).collect()
    assert len(found) == len(evidence) and any(r.traps for r in found)
    for r in found:
        wanted = sorted((t.event_time, t.trap_id) for t in rows.values() if t.event_time and t.event_time[:10] == r.date and r.cell_id
                        and (t.cell_id == r.cell_id or t.cell_id is None and t.device_id is not None and r.cell_id in cells[t.device_id]))
        assert [(t.event_time, t.trap_id) for t in r.traps] == wanted
        assert r.trap_storm == any((t.device_id, t.event_time[:13]) in storms for t in r.traps)
        before = evidence[r.request_id]
        assert r.evidence_count == before.evidence_count + bool(wanted) and r.context == before.context and r.notes == before.notes


def test_finding_rules(spark):
    nan, actions = float("nan"), ["a", "b", "c"]
    rows = [(1, "P1", "C", "2025-03-01", 0.95, actions), (2, "p1", "C", None, nan, None), (3, "P2", "C", "x", None, actions),
            (4, "P3", "D", "", 1.5, actions[:2]), (5, "P3", "D", "2025-03-01", 0.9, actions * 2), (6, "P3", "C", "2025-03-02", 0.89, actions)]
    findings = spark.createDataFrame(rows, "finding_id long, severity string, cell_id string, event_date string, confidence double, recommended_actions array<string>")
    health = spark.createDataFrame([("C", dt.date(2025, 3, 1))], "cell_tower_id string, event_date date")
    kpi = spark.createDataFrame([("D",)], "cell_id string")
    notes = spark.createDataFrame([("n.txt", "about cell c here")], "path string, text string")
    found = {r.finding_id: r.violations for r in triage.audit_findings(findings, health, kpi, notes).collect()}
    assert found == {1: [], 2: ["severity", "confidence", "actions"], 3: ["confidence"], 4: ["confidence", "actions", "evidence"],
                     5: ["actions", "evidence", "unsupported_confidence"], 6: []}
