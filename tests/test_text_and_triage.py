"""Validation, note parsing, note search and report rendering against plain-Python versions."""

from __future__ import annotations

import hashlib
import json
import os
import re

import pytest

from cellpulse.operators import documents, incidents, triage
from cellpulse.sources import raw

REQUIRED = ["cell_id", "metric", "value", "date"]


def _reject_constant(_):
    raise ValueError("non-standard number")


def python_validate(body):
    """Plain-Python statement of the request validation rules."""
    if body is None:
        return (False, "Request body must be valid JSON", None)
    try:
        obj = json.loads(body.strip(), parse_constant=_reject_constant)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (False, "Request body must be valid JSON", None)
    missing = [k for k in REQUIRED if k not in obj]
    if missing:
        return (False, "Missing required fields: " + str(missing), missing)
    return (True, None, [])


# Made-up request bodies for the test, covering the malformed shapes.
MADE_UP_BODIES = [
    '{"cell_id": "C1", "metric": "m", "value": 0.5, "date": "2025-03-01"}',
    '  {"cell_id": "C1", "metric": "m", "value": null, "date": "2025-03-01"}\n',
    "{'cell_id': 'C1', 'metric': 'm', 'value': 1, 'date': '2025-03-01'}",
    '{"cell_id": "C1", "metric": "m", "value": 1',
    '{"cell_id": "C1", "value": "0.25"}',
    '', None, '[1, 2]', '"text"', '{"value": NaN, "cell_id": "a", "metric": "m", "date": "d"}',
    '{"cell_id": "C1", "metric": "m", "value": "abc", "date": "2025-03-01", "extra": {"k": [1]}}',
    '{"cell_id": "C1", "metric": "m", "value": 1, "date": "d"}}',
    '{"cell_id": "C1", "metric": "m", "value": 1, "date": "d"} {"b": 2}',
    '{"cell_id": "C1", "metric": "m", "value": 1, "date": "d"},{"b": 2}',
    '{"cell_id": "C1", "metric": "m", "value": 1, "date": "d"}],[1',
    '{"cell_id": "C1", "metric": "m", "value": 01, "date": "d"}',
]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_validation_matches_python(spark, data_root, folder):
    df = raw.read_raw(spark, os.path.join(data_root, folder), raw.REQUESTS)
    made = spark.createDataFrame([(10_000_000 + i, None, b) for i, b in enumerate(MADE_UP_BODIES)],
                                 "request_id long, received_at timestamp, body string")
    df = df.unionByName(made)
    bodies = {r["request_id"]: r["body"] for r in df.collect()}
    out = triage.validate_requests(df).collect()
    assert len(out) == len(bodies)
    for r in out:
        want = python_validate(bodies[r["request_id"]])
        assert (r["valid"], r["error"]) == want[:2], bodies[r["request_id"]]
        if want[2] is not None:
            assert r["missing_keys"] == want[2]
        if want[0]:
            obj = json.loads(bodies[r["request_id"]].strip())
            assert r["cell_id"] == obj["cell_id"]
            assert r["severity"] == obj.get("severity", "P1")
            v = obj["value"]
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                assert r["value"] == float(v)


LINE_END = "\n\r\u0085  "


def python_header(text, name):
    """First NAME: followed by optional white space and a non-line-end run."""
    m = re.search(name + r":[ \t\n\x0b\f\r]*([^" + LINE_END + "]+)", text)
    return m.group(1) if m else ""


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_note_headers_match_python(spark, data_root, folder):
    files = raw.read_raw(spark, os.path.join(data_root, folder), raw.NOTES)
    out = documents.parse_noc_notes(files).collect()
    for r in out:
        text = bytes(r["content"]).decode("utf-8", errors="replace")
        assert r["raw_text"] == text
        for col, name in (("engineer", "ENGINEER"), ("region", "REGION"), ("devices", "DEVICES")):
            assert r[col] == python_header(text, name), (r["path"], col)
        m = re.search(r"noc_notes/(\d{4}-\d{2}-\d{2})/", r["path"])
        assert (r["file_date"] is None) == (m is None)
        assert r["file_name"] == r["path"].rsplit("/", 1)[-1]


def test_empty_header_takes_next_line(spark):
    # Made-up note text for the test.
    text = "INCIDENT: INC-1\r\nENGINEER:\r\nREGION: North  \nno devices here\n"
    files = spark.createDataFrame([("landing/noc_notes/x.txt", bytearray(text.encode()))], "path string, content binary")
    r = documents.parse_noc_notes(files).collect()[0]
    assert r["engineer"] == "REGION: North  " and r["region"] == "North  " and r["devices"] == ""
    assert r["file_date"] is None and r["incident_id"] == "INC-1" or r["incident_id"] == ""


def python_search(notes, keywords, k=3):
    out = []
    for kw in keywords:
        hits = sorted(p for p, t in notes.items() if kw.lower() in t.lower())[:k]
        if not hits:
            out.append((kw, None, None, None, f"No NOC notes found matching '{kw}'"))
        for i, p in enumerate(hits, 1):
            out.append((kw, i, p.rsplit("/", 1)[-1], notes[p][:600], None))
    return sorted(out, key=lambda r: (r[0], r[1] or 0))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_note_search_matches_python(spark, data_root, folder):
    files = raw.read_raw(spark, os.path.join(data_root, folder), raw.NOTES)
    notes = {r["path"]: bytes(r["content"]).decode("utf-8", errors="replace")
             for r in files.collect() if r["path"].endswith(".txt")}
    keywords = ["congestion", "Fibre cut", "CELL_000087", "", "cell_1000", "zzz-not-there", "ENGINEER"]
    kw = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    got = documents.search_notes(documents.searchable_notes(files), kw).collect()
    got = sorted([tuple(r) for r in got], key=lambda r: (r[0], r[1] or 0))
    assert got == python_search(notes, keywords)


def test_thousands_of_keywords_take_the_plan_of_a_few(spark):
    notes = {f"n{i:03}.txt": f"Cell_{i:06} is down near Straße {i % 7}\nİstanbul; a rather long tail of words, number {i}." for i in range(60)}
    keywords = [f"CELL_{i:06}" for i in range(5000)] + ["a rather long tail of words, number 7", "a rather long tail of woods", "STRASSE", "straße 3", "x" * 300, ""]
    table = spark.createDataFrame(list(notes.items()), "path string, text string")
    got = documents.search_notes(table, spark.createDataFrame([(k,) for k in keywords], "keyword string")).collect()
    assert sorted([tuple(r) for r in got], key=lambda r: (r[0], r[1] or 0)) == python_search(notes, keywords)


def python_report(f):
    """Plain-Python rendering of one finding."""
    key = "|".join([f["cell_id"], f["event_date"] or "", f["severity"], f["root_cause_hypothesis"]])
    inc = hashlib.sha256(key.encode()).hexdigest()[:8].upper()
    if f["confidence"] is None or f["confidence"] != f["confidence"] or f["recommended_actions"] is None:
        return inc, None
    detected = f["detected_at"].strftime("%Y-%m-%dT%H:%M:%SZ")
    actions = "\n".join(f"- [ ] {a}" for a in f["recommended_actions"])
    lines = [f"# {f['severity']} Incident — {f['cell_id']} — {inc}", "", "| Field | Value |", "|---|---|",
             f"| **Incident ID** | {inc} |", f"| **Severity** | {f['severity']} |", f"| **Cell** | {f['cell_id']} |",
             f"| **Event Date** | {f['event_date'] or 'N/A'} |", f"| **Detected** | {detected} |",
             f"| **Confidence** | {f['confidence']:.0%} |", "", "## Root Cause Hypothesis",
             f["root_cause_hypothesis"], "", "## Narrative", f["narrative"], "", "## Recommended Actions",
             actions, "", "---", "*Generated by automated triage*"]
    return inc, "\n".join(lines) + "\n"


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_reports_match_python(spark, data_root, folder):
    findings = raw.read_raw(spark, os.path.join(data_root, folder), raw.FINDINGS)
    want = {r["finding_id"]: python_report(r) for r in findings.collect()}
    got = {r["finding_id"]: (r["incident_id"], r["report"])
           for r in incidents.render_incident_reports(findings).collect()}
    assert got == want


def test_confidence_ties_round_to_even(spark):
    # Made-up finding for the test.
    import datetime as dt
    f = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 1, 12, 0), "P2", "C1", "", "h", "n", ["a"], 0.125)],
        "finding_id long, detected_at timestamp, severity string, cell_id string, event_date string, "
        "root_cause_hypothesis string, narrative string, recommended_actions array<string>, confidence double")
    rep = incidents.render_incident_reports(f).collect()[0]["report"]
    assert "| **Confidence** | 12% |" in rep and "| **Event Date** | N/A |" in rep
