"""Silent cells, neighbouring cells, customer history and the triage backlog on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools

from cellpulse.operators import customers, neighbours, silence, triage
from cellpulse.plans import refresh
from cellpulse.sources.lake import Lake, new_run_root

CALLS = "cdr_id string, caller_msisdn_hashed string, event_date date, hour int, start_timestamp timestamp, cell_tower_id string"


def at(text):
    return dt.datetime.fromisoformat(text)


def calls(spark, rows):
    return spark.createDataFrame([(f"{i:03}", who, at(t).date(), at(t).hour, at(t), cell) for i, (who, t, cell) in enumerate(rows)], CALLS)


def test_gaps_hold_the_calls_between_two_readings(spark):
    readings = [("A", "2025-03-01T00:10:00Z"), ("A", "2025-03-01 02:59:59"), ("A", "2025-03-01T12:00:00Z"), ("A", "n/a"), (None, "2025-03-09T00:00:00Z"),
                ("B", "2025-03-01T21:00:00Z"), ("C", "2025-03-01T03:00:00Z"), ("C", "2025-03-01T06:00:00Z"), ("D", None)]
    made = [("x", f"2025-03-01 {t}", c) for t, c in [("02:59:59", "A"), ("03:00:00", "A"), ("11:59:59", "A"), ("12:00:00", "A"), ("15:00:00", "A"),
                                                     ("00:00:00", "B"), ("23:00:00", "B"), ("04:00:00", "D")]] + [("x", "2025-03-02 00:00:00", "A")]
    found = silence.reporting_gaps(spark.createDataFrame(readings, "cell_id string, timestamp string"), calls(spark, made))
    assert sorted(map(tuple, found.collect())) == [
        ("A", at("2025-03-01 03:00"), at("2025-03-01 12:00"), 3, 2, False), ("A", at("2025-03-01 15:00"), at("2025-03-02 00:00"), 3, 1, True),
        ("C", at("2025-03-01 09:00"), at("2025-03-02 00:00"), 5, 0, True)]


def test_moves_follow_a_caller_across_hours(spark):
    made = [("x", "2025-03-01 01:00", "B"), ("x", "2025-03-01 01:30", "A"), ("x", "2025-03-01 05:00", "A"), ("x", "2025-03-01 07:00", "C"),
            ("x", "2025-03-01 07:00", "A"), ("y", "2025-03-01 02:00", "A"), ("y", "2025-03-01 03:00", "B"), ("z", "2025-03-01 02:00", "C")]
    moves = neighbours.cell_moves(calls(spark, made))
    assert sorted(map(tuple, moves.collect())) == [("A", "B", 2), ("A", "C", 2)]
    day = dt.date(2025, 3, 1)
    anomalies = spark.createDataFrame([(day, "A", 0.5, "P1"), (day, "B", 0.4, "P2"), (day, "Z", 0.3, "P3")],
                                      "event_date date, cell_tower_id string, observed_null_rate double, severity string")
    health = spark.createDataFrame([(day, "A", 0.5), (day, "B", 0.4), (dt.date(2025, 2, 28), "C", 0.9)],
                                   "event_date date, cell_tower_id string, null_rate_duration double")
    found = {r.cell_tower_id: tuple(r)[4:] for r in neighbours.anomaly_neighbourhood(anomalies, health, moves).collect()}
    assert found == {"A": (1, 2, 0.4, 1), "B": (1, 2, 0.5, 1), "Z": (0, 0, None, 0)}


def test_late_versions_correct_the_stored_history(spark):
    fields = "subscriber_id long, full_name string, plan_code string, segment string, home_region string, status string, updated_at timestamp"
    versions = [(1, "Ann Example", plan, "CONSUMER", None, "ACTIVE", at(f"2025-03-0{day}")) for day, plan in [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "a")]]
    wanted = [("a", at("2025-03-01"), at("2025-03-03"), False), ("b", at("2025-03-03"), at("2025-03-04"), False),
              (None, at("2025-03-04"), at("2025-03-05"), False), ("a", at("2025-03-05"), None, True)]
    lake = Lake(spark, new_run_root(spark, "customers"))
    # One version arrives late, then everything again.
    for some in (versions[:2] + versions[3:], versions, versions[::-1] * 2):
        stored = refresh.refresh_silver_customers(lake, spark.createDataFrame(some, fields)).orderBy("valid_from")
        rows = [(r.plan_code, r.valid_from, r.valid_to, r.is_current) for r in stored.collect()]
        assert (rows == wanted) == (len(some) >= 5) and "full_name" not in stored.columns
    assert customers.customer_periods(spark.createDataFrame([], fields)).count() == 0


def test_backlog_ignores_the_order_of_retries(spark):
    body = '{"cell_id": "C", "metric": "m", "value": 1, "date": "2025-03-01", "severity": "%s"}'
    undated = '{"cell_id": "C", "metric": "m", "value": 1, "date": ""}'
    requests = [(1, at("2025-03-02 10:00"), body % "P2"), (2, at("2025-03-02 09:00"), body % "P3"), (3, at("2025-03-02 09:00"), undated), (4, at("2025-03-02"), "{")]
    findings = [(7, at("2025-03-02 08:59"), "C", "2025-03-01"), (9, at("2025-03-02 09:00:01.9"), "C", "2025-03-01"),
                (8, at("2025-03-02 09:00:01.9"), "C", "2025-03-01"), (5, at("2025-03-03"), "C", "")]
    for order in itertools.islice(itertools.permutations(requests), 0, 24, 11):
        found = triage.triage_backlog(spark.createDataFrame(order, "request_id long, received_at timestamp, body string"),
                                      spark.createDataFrame(findings, "finding_id long, detected_at timestamp, cell_id string, event_date string"))
        assert sorted(map(tuple, found.collect())) == [("C", "m", "", 1, at("2025-03-02 09:00"), "P1", None, None),
                                                       ("C", "m", "2025-03-01", 2, at("2025-03-02 09:00"), "P3", 8, 1)]
