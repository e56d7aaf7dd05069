"""Bronze keeps every column and value, gold recovers from failed runs, and means are exact."""

from __future__ import annotations

import json
import os
import time
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cellpulse.functions.numeric import mean_rounded
from cellpulse.operators import triage
from cellpulse.plans import refresh
from cellpulse.sources.lake import Lake, new_run_root


def land(root, name, rows, modified=None):
    folder = os.path.join(root, "kpi", "2025-03-01")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        json.dump(rows, f)
    if modified:
        os.utime(path, (modified, modified))


def test_gold_recovers_after_a_failed_run(spark, tmp_path, monkeypatch):
    root, lake = str(tmp_path / "landing"), Lake(spark, new_run_root(spark, "recover"))

    def reading(cell):
        return {"cell_id": cell, "timestamp": "2025-03-01T00:00:00Z", "technology": "4G", "dl_throughput_mbps": 1.5,
                "ul_throughput_mbps": 1.5, "handover_success_rate": 0.5, "call_setup_success_rate": 0.5,
                "dl_prb_utilization": 0.5, "interference_level_dbm": -90.5, "rrc_connected_users": 3}
    land(root, "a.json", [reading("A")])
    run = lambda: refresh.run_daily_refresh(spark, lake, "file://" + root, "2025-03-02", "2025-03-02T00:00:00Z")
    run()
    land(root, "b.json", [reading("B")])
    with monkeypatch.context() as m:
        m.setattr(refresh, "refresh_gold_days", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    counts = {r["table_name"]: r["rows"] for r in run().collect()}
    assert counts["silver_kpi"] == counts["gold_kpi_performance"] == 2


def test_means_round_on_their_exact_value(spark):
    groups = {"tie": [0.97835, 0.97835], "below": [0.1, 0.1, 0.10014], "minus": [-0.00005], "many": [97.235] * 7}
    df = spark.createDataFrame([(k, x) for k, v in groups.items() for x in v], "k string, x double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(mean_rounded("x", 4).alias("m")).collect()}
    for k, v in groups.items():
        mean = sum(map(Decimal, map(str, v))) / len(v)
        assert got[k] == float(mean.quantize(Decimal("0.0001"), ROUND_HALF_UP)), k


@pytest.mark.parametrize("text,number", [("12d", None), ("1f", None), ("NaN", None), ("Infinity", None), ("12.5", 12.5),
                                         ("-3e2", -300.0)])
def test_only_numbers_are_values(spark, text, number):
    body = json.dumps({"cell_id": "A", "metric": "m", "value": text, "date": "2025-03-01"})
    df = spark.createDataFrame([(1, body)], "request_id long, body string")
    assert triage.validate_requests(df).first()["value"] == number
