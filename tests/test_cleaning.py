"""Gates, pseudonyms, type repair, time parts, rounding and dedup on hand-built rows."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from cellpulse.operators import cleaning, quality
from cellpulse.plans import silver

CDR_DDL = ("cdr_id string, caller_msisdn string, callee_msisdn string, call_type string, "
           "start_timestamp timestamp, duration_sec int, cell_tower_id string, disconnect_reason string, "
           "roaming_flag boolean, data_volume_mb double, landing_file string")
KPI_DDL = ("cell_id string, timestamp string, technology string, dl_throughput_mbps double, "
           "ul_throughput_mbps double, handover_success_rate double, call_setup_success_rate double, "
           "dl_prb_utilization double, interference_level_dbm double, rrc_connected_users bigint, "
           "landing_file string")


def ts(s):
    return dt.datetime.fromisoformat(s)


def cdr_row(cid, caller="+15550000001", when="2024-01-01 10:00:00", dur=10, cell="CELL_000001",
            reason="NORMAL", callee=None, f="landing/cdr/2024-01-01/a.parquet", ctype="VOICE"):
    return (cid, caller, callee, ctype, ts(when) if when else None, dur, cell, reason, False, 1.0, f)


def test_gate_keeps_present_fields_and_empty_text(spark):
    rows = [cdr_row("A"), cdr_row(None), cdr_row("B", caller=""), cdr_row("C", when=None),
            cdr_row("D", cell=None), cdr_row("A")]
    df = spark.createDataFrame(rows, CDR_DDL)
    kept = quality.quality_gate(df).select("cdr_id").collect()
    assert sorted(r[0] for r in kept) == ["A", "A", "B"]


def test_identical_rejects_collapse(spark):
    rows = [cdr_row(None), cdr_row(None), cdr_row("X", caller=None)]
    df = spark.createDataFrame(rows, CDR_DDL)
    assert quality.rejected_rows(df).count() == 2


def test_pseudonym_matches_published_example(spark):
    df = spark.createDataFrame([cdr_row("A", callee=None)], CDR_DDL)
    out = cleaning.pseudonymise(df).collect()[0]
    assert out["caller_msisdn_hashed"] == "0f29ed4b8717ea3f1c1b985d01db13337f5a921b691e8565e1885604e524a940"
    assert out["callee_msisdn_hashed"] is None
    assert "caller_msisdn" not in out.asDict()


def test_pseudonym_uses_utc_date_and_keeps_padding(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([cdr_row("A", caller=" +15550000001 ")], CDR_DDL)
        got = cleaning.pseudonymise(df).collect()[0]["caller_msisdn_hashed"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = hashlib.sha256(" +15550000001 2024-01-01".encode()).hexdigest()
    assert got == want


def test_text_types_are_repaired_without_errors(spark):
    df = spark.createDataFrame(
        [("A", "12.7", "3.5", "TRUE"), ("B", "abc", "x", "1"), ("C", None, None, "maybe"), ("D", "-4.9", "0", "0")],
        "cdr_id string, duration_sec string, data_volume_mb string, roaming_flag string")
    out = {r["cdr_id"]: r for r in cleaning.normalise_cdr_types(df).collect()}
    assert out["A"]["duration_sec"] == 12 and out["A"]["data_volume_mb"] == 3.5 and out["A"]["roaming_flag"] is True
    assert out["B"]["duration_sec"] is None and out["B"]["data_volume_mb"] is None and out["B"]["roaming_flag"] is True
    assert out["C"]["roaming_flag"] is None
    assert out["D"]["duration_sec"] == -4 and out["D"]["roaming_flag"] is False


def test_time_parts_of_text(spark):
    df = spark.createDataFrame(
        [("2025-03-01T23:00:00Z",), ("2025-03-02 05:00:00",), ("n/a",), (None,), ("2025-02-30T01:00:00Z",),
         ("2025-03-01T25:00:00Z",)], "timestamp string")
    out = cleaning.derive_time_parts(df).collect()
    assert [(r["event_date"], r["hour"]) for r in out] == [
        (dt.date(2025, 3, 1), 23), (dt.date(2025, 3, 2), 5), (None, None), (None, None), (None, None), (None, None)]


def test_rounding_is_half_away_from_zero_on_shortest_form(spark):
    df = spark.createDataFrame([(1.005, 0.12345, -2.675, 1.5)],
                               "dl_throughput_mbps double, handover_success_rate double, "
                               "ul_throughput_mbps double, call_setup_success_rate double")
    r = cleaning.round_kpi(df).collect()[0]
    assert r["dl_throughput_mbps"] == 1.01
    assert r["handover_success_rate"] == 0.1235
    assert r["ul_throughput_mbps"] == -2.68
    assert r["call_setup_success_rate"] == 1.5


def test_dedup_keeps_latest_landed_version(spark):
    rows = [cdr_row("A", dur=1, f="landing/cdr/2024-01-01/a"), cdr_row("A", dur=2, f="landing/cdr/2024-01-02/a"),
            cdr_row("A", dur=2, f="landing/cdr/2024-01-02/a"), cdr_row("B", dur=5)]
    df = spark.createDataFrame(rows, CDR_DDL)
    out = {r["cdr_id"]: r["duration_sec"] for r in cleaning.dedup_cdr(df).collect()}
    assert out == {"A": 2, "B": 5}


def test_kpi_two_technologies_at_one_instant_keep_one_row(spark):
    rows = [("C1", "2025-03-01T00:00:00Z", "5G", 1.0, 1.0, 0.9, 0.9, 0.5, -100.0, 10, "landing/kpi/x"),
            ("C1", "2025-03-01T00:00:00Z", "4G", 2.0, 1.0, 0.9, 0.9, 0.5, -100.0, 10, "landing/kpi/x")]
    df = spark.createDataFrame(rows, KPI_DDL)
    for n in (1, 3):
        got = silver.silver_kpi(df.repartition(n)).collect()
        assert len(got) == 1 and got[0]["technology"] == "4G"


def test_silver_moves_corrected_call_to_new_day(spark):
    rows = [cdr_row("A", when="2024-01-01 23:00:00", f="landing/cdr/2024-01-01/a"),
            cdr_row("A", when="2024-01-02 01:00:00", f="landing/cdr/2024-01-03/a")]
    out = silver.silver_cdr(spark.createDataFrame(rows, CDR_DDL)).collect()
    assert len(out) == 1 and out[0]["event_date"] == dt.date(2024, 1, 2) and out[0]["hour"] == 1


def test_silver_result_does_not_depend_on_partitioning(spark, sf0001):
    from cellpulse.sources import raw
    cdr = raw.read_raw(spark, sf0001, raw.CDR)
    a = silver.silver_cdr(cdr.repartition(1)).orderBy("cdr_id").collect()
    b = silver.silver_cdr(cdr.repartition(7, F.rand(3))).orderBy("cdr_id").collect()
    assert a == b
