"""Hard negatives against scoring every row with every anchor."""

from __future__ import annotations

import math

import numpy as np

from cellpulse.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, bucket int, size string, score double"


def expected(rows, every):
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            within = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            out |= {(anchor, p, rank + 1, n, -positive, -score) for rank, (score, n, _) in enumerate(within)}
    return out


def mined(spark, rows, every):
    table = spark.createDataFrame([(*r, 1, "x", 0.5) for r in rows], SCHEMA)
    return [tuple(r) for r in hard_negatives.hard_negatives(table, every).collect()]


def test_close_and_repeated_vectors(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    vectors = centres[draw.integers(0, 6, 700)] + draw.normal(size=(700, 8)) * 0.3
    vectors *= draw.choice([0.1, 1, 5], 700)[:, None]
    rows = [(i, int(draw.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, i % 2, vectors[0].tolist()) for i in range(60)]  # many rows tie
    found = mined(spark, rows, 20)
    assert len(found) == len(set(found)) and set(found) == expected(rows, 20)


def test_very_large_components_are_scored_exactly(spark):
    rows = [(i, i % 2, [float(2**18 + i * 1024), float(i)]) for i in range(12)]
    assert set(mined(spark, rows, 4)) == expected(rows, 4)


def test_odd_rows_take_no_part(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.1]), (2, 2, [0.6, 0.1]), (3, None, [0.6, 0.1]), (4, 2, None), (5, 2, [0.6, None]),
            (6, 2, [float("nan"), 1.0]), (7, 2, [0.6, 0.1, 0.2]), (8, 2, [0.0, 0.0]), (9, 2, []), (None, 2, [0.6, 0.1])]
    assert set(mined(spark, rows, 10)) == expected(rows, 10) != set()
    assert mined(spark, [], 10) == []
