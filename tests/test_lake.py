"""Write patterns of the lake: upsert by day, distinct appends, batch appends, tags, exports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellpulse.operators import quality
from cellpulse.plans import refresh, silver
from cellpulse.sources import raw
from cellpulse.sources.lake import Lake, local_path, new_run_root

DDL = "cdr_id string, v int, event_date date"


@pytest.fixture()
def lake(spark):
    return Lake(spark, new_run_root(spark, "test"))


def rows(lake, name="t"):
    return sorted(tuple(r) for r in lake.read("silver", name).select("cdr_id", "v", "event_date").collect())


def test_upsert_moves_a_key_and_removes_the_emptied_day(spark, lake):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    lake.upsert(spark.createDataFrame([("A", 1, d1), ("B", 1, d2)], DDL), "silver", "t", ["cdr_id"])
    lake.upsert(spark.createDataFrame([("A", 2, d2)], DDL), "silver", "t", ["cdr_id"])
    assert rows(lake) == [("A", 2, d2), ("B", 1, d2)]
    day_dir = os.path.join(local_path(lake.path("silver", "t")), "event_date=2024-01-01")
    parquet = [f for f in os.listdir(day_dir) if f.endswith(".parquet")] if os.path.isdir(day_dir) else []
    assert spark.read.parquet(lake.path("silver", "t")).filter(F.col("event_date") == d1).count() == 0
    assert all(spark.read.parquet(os.path.join(day_dir, f)).count() == 0 for f in parquet)


def test_upsert_is_idempotent_and_keeps_keys_unique(spark, lake):
    d1 = dt.date(2024, 1, 1)
    batch = spark.createDataFrame([("A", 1, d1), ("C", 3, None)], DDL)
    lake.upsert(spark.createDataFrame([("B", 1, d1), ("C", 0, None)], DDL), "silver", "t", ["cdr_id"])
    lake.upsert(batch, "silver", "t", ["cdr_id"])
    once = rows(lake)
    lake.upsert(batch, "silver", "t", ["cdr_id"])
    assert rows(lake) == once == [("A", 1, d1), ("B", 1, d1), ("C", 3, None)]


def test_upsert_rewrites_only_days_with_replaced_rows(spark, lake):
    d1, d2, d3 = (dt.date(2024, 1, n) for n in (1, 2, 3))

    def stored():
        found = spark.read.parquet(lake.path("silver", "t")).select("event_date", F.input_file_name().alias("f"))
        return {(r[0], r[1]) for r in found.collect()}

    lake.upsert(spark.createDataFrame([("A", 1, d1), ("B", 1, d2), ("C", None, d3)], DDL), "silver", "t", ["cdr_id"])
    first = stored()
    batch = spark.createDataFrame([("A", 2, d1), ("D", 1, d2), ("C", None, d3)], DDL)
    assert sorted(lake.upsert(batch, "silver", "t", ["cdr_id"])) == [d1, d2]
    second = stored()
    assert {d for d, _ in first - second} == {d1} and {d for d, _ in second - first} == {d1, d2}
    assert lake.upsert(batch, "silver", "t", ["cdr_id"]) == [] and stored() == second
    assert sorted(map(str, rows(lake))) == sorted(map(str, [("A", 2, d1), ("B", 1, d2), ("D", 1, d2), ("C", None, d3)]))
    # A repeated key is no repeat of the stored row: both copies replace it.
    lake.upsert(spark.createDataFrame([("B", 1, d2), ("B", 1, d2)], DDL), "silver", "t", ["cdr_id"])
    assert [r[:2] for r in rows_of(lake, "B")] == [("B", 1), ("B", 1)]


def rows_of(lake, key):
    return [tuple(r) for r in lake.read("silver", "t").filter(F.col("cdr_id") == key).select("cdr_id", "v").collect()]


def test_upsert_in_two_batches_equals_one_run(spark, sf0001):
    cdr = raw.read_raw(spark, sf0001, raw.CDR)
    cut = "landing/cdr/2025-03-21"
    split = Lake(spark, new_run_root(spark, "split"))
    split.upsert(silver.silver_cdr(cdr.filter(F.col("landing_file") < cut)), "silver", "cdr", ["cdr_id"])
    split.upsert(silver.silver_cdr(cdr.filter(F.col("landing_file") >= cut)), "silver", "cdr", ["cdr_id"])
    cols = ["cdr_id", "duration_sec", "landing_file", "caller_msisdn_hashed", "event_date"]
    got = sorted(tuple(r) for r in split.read("silver", "cdr").select(*cols).collect())
    want = sorted(tuple(r) for r in silver.silver_cdr(cdr).select(*cols).collect())
    assert got == want


def test_quarantine_rerun_adds_nothing(spark, lake):
    ddl = "cdr_id string, caller_msisdn string, start_timestamp timestamp, cell_tower_id string"
    bad = spark.createDataFrame([(None, "x", None, "c"), (None, "x", None, "c"), ("A", None, None, None)], ddl)
    good = spark.createDataFrame([("A", "x", dt.datetime(2024, 1, 1), "c")], ddl)
    assert refresh.quarantine_rejects(lake, good, ["cdr_id", "caller_msisdn", "start_timestamp", "cell_tower_id"],
                                      "cdr", "2025-03-31T06:00:00Z") == 0
    assert lake.read("quarantine", "cdr") is None
    for when in ("2025-03-31T06:00:00Z", "2025-04-01T06:00:00Z"):
        refresh.quarantine_rejects(lake, bad, ["cdr_id", "caller_msisdn", "start_timestamp", "cell_tower_id"],
                                   "cdr", when)
    q = lake.read("quarantine", "cdr").collect()
    assert len(q) == 2
    assert {r["quarantine_ts"] for r in q} == {dt.datetime(2025, 3, 31, 6, 0)}
    assert {r["quarantine_reason"] for r in q} == {"null_mandatory_field"}


def test_batch_append_replay_widening_and_type_change(spark, lake):
    a = spark.createDataFrame([("A", 1)], "cdr_id string, v int")
    b = spark.createDataFrame([("B", 2, "n1")], "cdr_id string, v int, node string")
    lake.append_batch(a, "bronze", "t", 0)
    lake.append_batch(b, "bronze", "t", 1)
    lake.append_batch(a, "bronze", "t", 0)
    got = sorted(tuple(r) for r in lake.read("bronze", "t", batches=True).select("cdr_id", "v", "node").collect())
    assert got == [("A", 1, None), ("B", 2, "n1")]
    with pytest.raises(ValueError, match="changes type"):
        lake.append_batch(spark.createDataFrame([("C", "x")], "cdr_id string, v string"), "bronze", "t", 2)


def test_pii_tags_survive_storage(spark, sf0001, lake):
    stored = refresh.refresh_silver_cdr(lake, raw.read_raw(spark, sf0001, raw.CDR), "2025-03-31T06:00:00Z")
    tags = sorted(tuple(r) for r in refresh.column_tags(stored).collect())
    assert tags == [("callee_msisdn_hashed", "pseudonymised", "callee_msisdn"),
                    ("caller_msisdn_hashed", "pseudonymised", "caller_msisdn")]
    assert not {"caller_msisdn", "callee_msisdn"} & set(stored.columns)


def test_gold_totals_equal_silver_rows(spark, sf0001, lake):
    refresh.refresh_silver_cdr(lake, raw.read_raw(spark, sf0001, raw.CDR), "2025-03-31T06:00:00Z")
    gold = refresh.refresh_gold(lake)
    total = gold[refresh.GOLD_HEALTH].agg(F.sum("total_calls")).collect()[0][0]
    assert total == lake.read("silver", "cdr").count()


def test_cluster_layout_orders_cells_within_each_file(spark, sf0001, lake):
    from cellpulse.plans import jobs
    h = jobs.gold_network_health(spark, sf0001)
    stored = refresh.cluster_health_by_cell(lake, h)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, h.select(*stored.columns).collect()))
    per_file = (spark.read.parquet(lake.path("gold", refresh.GOLD_HEALTH))
                .withColumn("f", F.input_file_name()).withColumn("i", F.monotonically_increasing_id()))
    for f, in per_file.select("f").distinct().collect():
        cells = [r[0] for r in per_file.filter(F.col("f") == f).orderBy("i").select("cell_tower_id").collect()]
        assert cells == sorted(cells)


def test_incident_export_is_retry_safe(spark, sf0001, lake):
    from cellpulse.operators import incidents
    from cellpulse.plans import incidents as plan
    rendered = incidents.render_incident_reports(raw.read_raw(spark, sf0001, raw.FINDINGS))
    first = sorted(map(tuple, plan.write_incident_reports(lake, rendered, lake.root + "/export").collect()))
    table1 = sorted(map(tuple, lake.read("triage", "incidents").select("incident_hash", "report").collect()))
    second = sorted(map(tuple, plan.write_incident_reports(lake, rendered, lake.root + "/export").collect()))
    table2 = sorted(map(tuple, lake.read("triage", "incidents").select("incident_hash", "report").collect()))
    assert first == second and table1 == table2
    folder = os.path.join(local_path(lake.root), "export", "incidents")
    files = sorted(os.listdir(folder))
    assert len(files) == len(table1)
    by_id = {r["file_name"]: r["report"] for r in lake.read("triage", "incidents").collect()}
    for name in files:
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            assert fh.read() == by_id[name]


def test_alert_history_records_fire_and_rearms(spark, lake):
    from cellpulse.plans import alerts
    p1 = spark.createDataFrame([(1,)], "p1_count bigint")
    assert alerts.evaluate_alert(spark, lake, p1, "2025-03-31T08:30:00Z").collect()[0]["fires"] is True
    assert alerts.evaluate_alert(spark, lake, p1, "2025-03-31T20:00:00Z").collect()[0]["fires"] is False
    assert alerts.evaluate_alert(spark, lake, p1, "2025-04-01T08:30:00Z").collect()[0]["fires"] is True
    assert lake.read("alerts", "history").count() == 2


def test_gold_by_touched_days_equals_full_rebuild(spark, sf0001):
    cut = {"cdr": "landing/cdr/2025-03-20", "kpi": "landing/kpi/2025-03-20"}
    cdr = raw.read_raw(spark, sf0001, raw.CDR)
    kpi = raw.read_raw(spark, sf0001, raw.KPI)
    inc = Lake(spark, new_run_root(spark, "incremental"))
    for first in (True, False):
        cdr_part = (F.col("landing_file") < cut["cdr"]) if first else (F.col("landing_file") >= cut["cdr"])
        kpi_part = (F.col("landing_file") < cut["kpi"]) if first else (F.col("landing_file") >= cut["kpi"])
        cdr_days, kpi_days = [], []
        refresh.refresh_silver_cdr(inc, cdr.filter(cdr_part), "2025-03-31T06:00:00Z", touched_days=cdr_days)
        refresh.refresh_silver_kpi(inc, kpi.filter(kpi_part), touched_days=kpi_days)
        refresh.refresh_gold_days(inc, cdr_days, kpi_days)
    full = Lake(spark, new_run_root(spark, "full"))
    refresh.refresh_silver_cdr(full, cdr, "2025-03-31T06:00:00Z")
    refresh.refresh_silver_kpi(full, kpi)
    want = refresh.refresh_gold(full)
    for name in refresh.GOLD_TABLES:
        cols = want[name].columns
        got = sorted(map(tuple, inc.read("gold", name).select(*cols).collect()), key=str)
        assert got == sorted(map(tuple, want[name].collect()), key=str), name


def test_invariant_failure_stops_the_merge(spark):
    bronze = spark.createDataFrame([("A",)], "cdr_id string")
    # Made-up silver rows: one more row than bronze and a hash that is not 64 hex digits.
    bad = spark.createDataFrame([("A", "xyz", None), ("B", "a" * 64, "b" * 64)],
                                "cdr_id string, caller_msisdn_hashed string, callee_msisdn_hashed string")
    with pytest.raises(refresh.InvariantError, match="caller_hash_is_64_hex=1"):
        refresh.check_silver_invariants(bronze, bad)
    checks = {r["check_name"]: r["failing_rows"] for r in quality.silver_invariants(bronze, bad).collect()}
    assert checks == {"silver_not_larger_than_bronze": 1, "caller_hash_is_64_hex": 1,
                      "callee_hash_is_64_hex_or_null": 0}
