"""Scoring and report semantics on small hand-built daily tables."""

from __future__ import annotations

import datetime as dt

import pytest

from cellpulse.operators import anomaly, reports, rollups

HEALTH_DDL = ("event_date date, cell_tower_id string, total_calls bigint, congestion_drops bigint, "
              "drop_rate_pct double, avg_duration_sec double, null_rate_duration double, "
              "roaming_calls bigint, avg_data_volume_mb double, distinct_call_types bigint")
D0 = dt.date(2024, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def health(spark, rows):
    """rows: (day index, cell, null rate[, calls, drop rate])"""
    full = []
    for r in rows:
        i, cell, rate = r[:3]
        calls = r[3] if len(r) > 3 else 100
        drop = r[4] if len(r) > 4 else 1.0
        full.append((day(i), cell, calls, 1, drop, 10.0, rate, 0, 1.0, 1))
    return spark.createDataFrame(full, HEALTH_DDL)


def test_latest_day_excluded_from_its_own_baseline_or_not(spark):
    h = health(spark, [(0, "C", 0.01), (1, "C", 0.02), (2, "C", 0.03), (3, "C", 0.08)])
    on_day = anomaly.null_rate_anomalies(h, day(3)).collect()
    assert len(on_day) == 1 and on_day[0]["z_score"] == 6.0 and on_day[0]["severity"] == "P1"
    assert on_day[0]["baseline_mean"] == 0.02 and on_day[0]["baseline_stddev"] == 0.01
    assert anomaly.null_rate_anomalies(h, day(4)).count() == 0
    assert anomaly.p1_cell_count(h, day(3)).collect()[0]["p1_count"] == 1


def test_constant_baseline_and_short_history_are_dropped(spark):
    h = health(spark, [(0, "FLAT", 0.01), (1, "FLAT", 0.01), (2, "FLAT", 0.01), (3, "FLAT", 0.9),
                       (1, "NEW", 0.01), (2, "NEW", 0.02), (3, "NEW", 0.9)])
    assert anomaly.null_rate_anomalies(h, day(3)).count() == 0


def test_latest_day_is_table_wide(spark):
    h = health(spark, [(0, "A", 0.01), (1, "A", 0.02), (2, "A", 0.03), (3, "A", 0.5),
                       (0, "B", 0.01), (1, "B", 0.02), (2, "B", 0.03), (4, "B", 0.03)])
    rows = anomaly.null_rate_anomalies(h, day(9)).collect()
    assert [r["cell_tower_id"] for r in rows] in ([], ["B"])
    assert all(r["event_date"] == day(4) for r in rows)


@pytest.mark.parametrize("days,expected", [(10, []), (11, [("P2", 3.02)])])
def test_feed_spike_needs_history(spark, days, expected):
    rows = [(i, "C", 0.01) for i in range(days - 1)] + [(days - 1, "C", 0.5)]
    out = anomaly.anomaly_feed(health(spark, rows)).collect()
    assert [(r["severity"], r["z_score"]) for r in out] == expected


def test_call_setup_drops_only(spark):
    ddl = ("event_date date, cell_id string, technology string, avg_call_setup_success_rate double, "
           "avg_dl_throughput_mbps double, peak_connected_users bigint")
    rows = []
    for cell, last in (("DROP", 0.5), ("RISE", 1.5)):
        rows += [(day(i), cell, "4G", v, 10.0, 5) for i, v in enumerate([0.97, 0.98, 0.99])]
        rows.append((day(3), cell, "4G", last, 10.0, 5))
    g = spark.createDataFrame(rows, ddl)
    out = anomaly.call_setup_anomalies(g, day(3)).collect()
    assert [(r["cell_id"], r["severity"]) for r in out] == [("DROP", "P1")]


def test_alert_rearms_after_a_day(spark):
    p1 = spark.createDataFrame([(2,)], "p1_count bigint")
    now = "2025-03-31T08:30:00Z"
    assert anomaly.alert_decision(p1, None, now).collect()[0]["fires"] is True
    assert anomaly.alert_decision(p1, "2025-03-30T09:00:00Z", now).collect()[0]["fires"] is False
    fired = anomaly.alert_decision(p1, "2025-03-30T08:30:00Z", now).collect()[0]
    assert fired["fires"] is True and fired["subject"].startswith("[TELECOM P1]")
    none = anomaly.alert_decision(spark.createDataFrame([(0,)], "p1_count bigint"), None, now).collect()[0]
    assert none["fires"] is False and none["subject"] is None


def test_drop_rate_reported_times_100_by_default(spark):
    cdr_ddl = "event_date date, cell_tower_id string, disconnect_reason string, duration_sec int, " \
              "roaming_flag boolean, data_volume_mb double, call_type string, caller_msisdn_hashed string"
    rows = [(day(0), "C", "CONGESTION" if i == 0 else "NORMAL", 10, False, 1.0, "VOICE", "h") for i in range(20)]
    h = rollups.daily_network_health(spark.createDataFrame(rows, cdr_ddl))
    assert h.collect()[0]["drop_rate_pct"] == 5.0
    assert reports.cell_health_trend(h, day(1)).collect()[0]["drop_rate_pct"] == 500.0
    assert reports.cell_health_trend(h, day(1), true_percent=True).collect()[0]["drop_rate_pct"] == 5.0


def test_all_null_reason_gives_null_drops(spark):
    cdr_ddl = "event_date date, cell_tower_id string, disconnect_reason string, duration_sec int, " \
              "roaming_flag boolean, data_volume_mb double, call_type string, caller_msisdn_hashed string"
    rows = [(day(0), "C", None, None, None, None, None, None)] * 3
    r = rollups.daily_network_health(spark.createDataFrame(rows, cdr_ddl)).collect()[0]
    assert r["congestion_drops"] is None and r["drop_rate_pct"] is None and r["roaming_calls"] is None
    assert r["null_rate_duration"] == 1.0 and r["avg_duration_sec"] is None and r["distinct_call_types"] == 0


def test_trailing_window_is_inclusive(spark):
    as_of = day(40)
    h = health(spark, [(10, "A", 0.1), (9, "B", 0.1)])
    assert [r["cell_tower_id"] for r in reports.cell_health_trend(h, as_of).collect()] == ["A"]


def test_top_k_ties_break_on_cell_id(spark):
    h = health(spark, [(0, f"C{i:02d}", 0.1) for i in range(11, 0, -1)])
    out = [r["cell_tower_id"] for r in reports.top_cells_null_rate(h, day(1)).collect()]
    assert out == [f"C{i:02d}" for i in range(1, 11)]


def test_requests_from_anomalies_validate(spark):
    from cellpulse.operators import triage
    h = health(spark, [(0, "C", 0.01), (1, "C", 0.02), (2, "C", 0.03), (3, "C", 0.08)])
    g = spark.createDataFrame([], "event_date date, cell_id string, technology string, "
                                  "avg_call_setup_success_rate double, avg_dl_throughput_mbps double, "
                                  "peak_connected_users bigint")
    req = anomaly.anomalies_to_requests(anomaly.null_rate_anomalies(h, day(3)),
                                        anomaly.call_setup_anomalies(g, day(3)))
    from pyspark.sql import functions as F
    v = triage.validate_requests(req.withColumn("request_id", F.lit(1).cast("long"))).collect()[0]
    assert v["valid"] and v["cell_id"] == "C" and v["value"] == 0.08 and v["date"] == "2024-01-04"
    ctx = triage.anomaly_context(triage.valid_requests(
        triage.validate_requests(req.withColumn("request_id", F.lit(1).cast("long")))), h).collect()[0]
    assert ctx["error"] is None and ctx["null_rate_duration"] == 0.08


@pytest.mark.parametrize("as_of", ["2025-03-20", "2025-03-30", "2025-04-02"])
def test_p1_count_equals_p1_rows(spark, sf001, as_of):
    from cellpulse.plans import jobs
    health = jobs.gold_network_health(spark, sf001)
    scored = anomaly.null_rate_anomalies(health, as_of)
    p1_rows = scored.filter("severity = 'P1'").count()
    assert anomaly.p1_cell_count(health, as_of).collect()[0]["p1_count"] == p1_rows


def test_lookback_limits_the_baseline(spark):
    rows = [(0, "C", 0.50), (1, "C", 0.50), (2, "C", 0.01), (3, "C", 0.02), (4, "C", 0.03), (5, "C", 0.08)]
    h = health(spark, rows)
    full = anomaly.null_rate_anomalies(h, day(5)).collect()
    recent = anomaly.null_rate_anomalies(h, day(5), lookback_days=3).collect()
    assert full == [] and [(r["z_score"], r["severity"]) for r in recent] == [(6.0, "P1")]


def test_newest_first_variant(spark):
    h = health(spark, [(0, "A", 0.9), (1, "B", 0.1), (1, "C", 0.2)])
    out = [r["cell_tower_id"] for r in reports.highest_null_rate_days(h, k=2, newest_first=True).collect()]
    assert out == ["C", "B"]


@pytest.mark.parametrize("as_of", ["2025-03-20", "2025-03-30"])
def test_request_bodies_validate_with_the_same_values(spark, sf001, as_of):
    from pyspark.sql import functions as F

    from cellpulse.operators import triage
    from cellpulse.plans import jobs
    req = jobs.anomalies_to_requests(spark, sf001, as_of=as_of).withColumn(
        "request_id", F.monotonically_increasing_id())
    rows = {r["request_id"]: r for r in req.collect()}
    checked = triage.validate_requests(req.select("request_id", "body")).collect()
    assert len(checked) == len(rows)
    for v in checked:
        r = rows[v["request_id"]]
        assert v["valid"] and v["error"] is None
        assert (v["cell_id"], v["metric"], v["value"], v["z_score"], v["date"], v["severity"]) == \
               (r["cell_id"], r["metric"], r["value"], r["z_score"], r["date"], r["severity"])
