"""Which files ingest reads, and which files merges and exports leave behind. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from cellpulse.operators import incidents
from cellpulse.plans import refresh
from cellpulse.plans.incidents import write_incident_reports
from cellpulse.sources.lake import Lake, local_path, new_run_root


@pytest.fixture
def lake(spark):
    return Lake(spark, f"{new_run_root(spark, 'files')}/lake")


def files(path, suffix=".parquet"):
    return sorted(os.path.join(folder, f) for folder, _, names in os.walk(local_path(path)) for f in names if f.endswith(suffix))


def land(landing, name, rows):
    folder = os.path.join(local_path(landing), "kpi", "2025-03-01")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        json.dump(rows, file)


def test_a_first_load_leaves_few_files_and_no_copies(spark, lake):
    days = 12
    rows = spark.range(6000).repartition(16).selectExpr(
        "CAST(id AS STRING) AS cdr_id", f"date_add(DATE'2025-03-01', CAST(id % {days} AS INT)) AS event_date", "id AS x")
    shared = os.path.dirname(os.path.dirname(lake.root))
    before = set(files(shared))
    assert len(lake.upsert(rows, "silver", "t", ["cdr_id"])) == days
    assert len(files(lake.path("silver", "t"))) <= days + 8  # days and range slices, not days times tasks
    lake.upsert(rows.limit(10), "silver", "t", ["cdr_id"])
    assert lake.read("silver", "t").count() == 6000
    left = set(files(shared)) - before
    assert not [f for f in left if "/silver/t/" not in os.path.normpath(f)]


def finding(i, when=1, confidence=0.5):
    return (i, dt.datetime(2025, 3, when), "P1", f"C{i}", "2025-03-01", "cause", "story", ["act"], confidence)


def test_one_new_finding_writes_one_report_and_a_retry_none(spark, lake):
    columns = ("finding_id long, detected_at timestamp, severity string, cell_id string, event_date string, "
               "root_cause_hypothesis string, narrative string, recommended_actions array<string>, confidence double")
    export = f"{lake.root}-export"

    def run(rows):
        marks = {f: os.stat(f).st_mtime_ns for f in files(export, ".md") + files(lake.path("triage", "incidents"))}
        write_incident_reports(lake, incidents.render_incident_reports(spark.createDataFrame(rows, columns)), export).collect()
        now = {f: os.stat(f).st_mtime_ns for f in files(export, ".md") + files(lake.path("triage", "incidents"))}
        return sorted(f.rsplit(".", 1)[-1] for f in now if marks.get(f) != now[f])

    some = [finding(i) for i in range(8)]
    assert run(some + [finding(99, confidence=float("nan"))]).count("md") == 8  # no number, no report, no failure
    assert run(some) == []
    assert run(some + [finding(50)]).count("md") == 1
    assert run([finding(3, when=2, confidence=0.75)]).count("md") == 1  # a later version replaces the stored one
    assert lake.read("triage", "incidents").count() == 9


def test_columns_worked_out_when_rows_are_stored(spark, lake):
    def finish(rows):
        return rows.select("id", "event_date", F.sha2("number", 256).alias("hashed"), F.spark_partition_id().alias("task"))

    def batch(ids, day, number):
        return spark.createDataFrame([(i, dt.date(2025, 3, day), number) for i in ids], "id long, event_date date, number string")

    # A first load, rows for a stored day and a new one, and a replaced row that moves to another day.
    steps = [(batch(range(6), 1, "a"), 1), (batch([6], 1, "b").union(batch([7], 2, "b")), 2), (batch([0], 2, "c"), 2)]
    for rows, days in steps:
        assert len(lake.upsert(rows.repartition(3), "silver", "t", ["id"], finish=finish)) == days
    found = {r["id"]: (r["event_date"].day, r["hashed"]) for r in lake.read("silver", "t").collect()}
    hashed = {x: hashlib.sha256(x.encode()).hexdigest() for x in "abc"}
    assert found == {0: (2, hashed["c"]), **{i: (1, hashed["a"]) for i in range(1, 6)}, 6: (1, hashed["b"]), 7: (2, hashed["b"])}


def test_calls_are_hashed_after_they_are_shuffled(spark, lake, monkeypatch):
    written, shuffled = lake._write_days, []
    monkeypatch.setattr(lake, "_write_days", lambda rows, *args: (shuffled.append(rows.columns), written(rows, *args)))
    calls = spark.createDataFrame([("C1", "+15550000001", None, dt.datetime(2025, 3, 1), "CELL_1", "landing/cdr/a")],
                                  "cdr_id string, caller_msisdn string, callee_msisdn string, start_timestamp timestamp, "
                                  "cell_tower_id string, landing_file string")
    stored = refresh.refresh_silver_cdr(lake, calls, "2025-03-31T06:00:00Z")
    assert "caller_msisdn_hashed" not in shuffled[0] and len(shuffled) == 1
    assert "caller_msisdn" not in stored.columns and len(stored.first()["caller_msisdn_hashed"]) == 64
