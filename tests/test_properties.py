"""Property tests: exact rounded means and upsert sequences against plain-Python models."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellpulse.functions.numeric import mean_rounded, ratio_rounded
from cellpulse.sources.lake import Lake, new_run_root

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

groups = st.lists(st.lists(st.integers(-20000, 20000), min_size=1, max_size=6), min_size=1, max_size=40)


@SETTINGS
@given(groups)
def test_mean_rounding_is_exact_half_away_from_zero(spark, values):
    rows = [(g, v / 10000) for g, vs in enumerate(values) for v in vs]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: (r["m2"], r["p2"]) for r in df.groupBy("g").agg(
        mean_rounded("x", 2).alias("m2"), mean_rounded("x", 2, factor=100).alias("p2")).collect()}
    for g, vs in enumerate(values):
        exact = sum(Decimal(v) / 10000 for v in vs) / len(vs)
        want2 = float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        want_p = float((exact * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[g] == (want2, want_p), (vs, exact)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(1, 400)), min_size=1, max_size=40))
def test_ratio_rounding_is_exact(spark, pairs):
    pairs = [(a % (b + 1), b) for a, b in pairs]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(ratio_rounded("a", "b", 2, 100)).collect()]
    want = [float((Decimal(a) * 100 / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            for a, b in pairs]
    assert got == want


batches = st.lists(st.lists(st.tuples(st.sampled_from("ABCDEFG"), st.integers(0, 3), st.integers(0, 99)),
                            min_size=1, max_size=6), min_size=1, max_size=3)


@SETTINGS
@given(batches)
def test_upsert_sequences_match_last_write_wins(spark, seq):
    lake = Lake(spark, new_run_root(spark, "prop"))
    model = {}
    d0 = dt.date(2024, 1, 1)
    for batch in seq:
        latest = {}
        for key, day, value in batch:
            latest[key] = (day, value)
        rows = [(k, v, d0 + dt.timedelta(days=d)) for k, (d, v) in latest.items()]
        lake.upsert(spark.createDataFrame(rows, "k string, v int, event_date date"), "silver", "t", ["k"])
        model.update({k: (v, d0 + dt.timedelta(days=d)) for k, (d, v) in latest.items()})
    stored = lake.read("silver", "t")
    got = {r["k"]: (r["v"], r["event_date"]) for r in stored.collect()}
    assert stored.count() == len(got)
    assert got == model
    days_present = {r[0] for r in stored.select("event_date").distinct().collect()}
    assert days_present == {d for _, d in model.values()}
    assert stored.filter(F.col("k").isNull()).count() == 0


KEYS = ["cell_id", "metric", "value", "date", "z_score", "severity", "extra"]
values = st.one_of(st.none(), st.booleans(), st.integers(-1000, 1000),
                   st.floats(allow_nan=False, allow_infinity=False, width=32),
                   st.text(alphabet="abcXYZ_-. 0123456789", max_size=8),
                   st.lists(st.integers(0, 9), max_size=2))
bodies = st.tuples(st.dictionaries(st.sampled_from(KEYS), values, max_size=7),
                   st.sampled_from(["plain", "spaced", "single", "truncated", "list", "padded", "trailing"]))


def _render(obj, style):
    import json
    text = json.dumps(obj)
    if style == "spaced":
        return json.dumps(obj, indent=2)
    if style == "single":
        return text.replace('"', "'")
    if style == "truncated":
        return text[:-1]
    if style == "list":
        return json.dumps([obj])
    if style == "padded":
        return "  \n" + text + " \t"
    if style == "trailing":
        return text + "}"
    return text


@SETTINGS
@given(st.lists(bodies, min_size=1, max_size=25))
def test_validation_matches_python_rules(spark, cases):
    from cellpulse.operators import triage
    from tests.test_text_and_triage import python_validate
    texts = [_render(obj, style) for obj, style in cases]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id long, body string")
    for r in triage.validate_requests(df).collect():
        want = python_validate(texts[r["request_id"]])
        assert (r["valid"], r["error"]) == want[:2], texts[r["request_id"]]
