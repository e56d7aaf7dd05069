"""Exact copies against a brute-force grouping, over texts made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from cellpulse.llm import exact_copies

SCHEMA = "doc_id long, text string, digest string, kept int, place string"
ROWS = [(1, "Guten Tag", "x", 1, "p"), (2, "guten tag", None, None, None), (3, "GUTEN TAG", "x", 0, ""), (4, None, "", 1, "p"),
        (5, "", "x", 1, "p"), (6, "ÄPFEL", "x", 1, "p"), (7, "äpfel", "x", 1, "p"), (8, "Äpfel", "x", 1, "p"),
        (9, "long " * 40_000, "x", 1, "p"), (10, "Long " * 40_000, "x", 1, "p"), (11, "alone", "x", 1, "p"), (12, "alone ", "x", 1, "p")]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


def written(spark, tmp_path, rows, name="docs"):
    path = str(tmp_path / name)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("append").parquet(path)
    return path


def test_equal_texts_share_the_largest_id(spark, tmp_path):
    found = exact_copies.exact_copies(spark, written(spark, tmp_path, ROWS))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in found.collect()} == expected(ROWS)


def test_texts_that_only_share_a_digest_are_told_apart(spark, tmp_path):
    found = exact_copies.exact_copies(spark, written(spark, tmp_path, ROWS), digest=lambda text: F.length(text).cast("string"))
    assert {tuple(r) for r in found.collect()} == expected(ROWS)


def test_later_runs_go_on_from_the_state(spark, tmp_path):
    state = str(tmp_path / "state")
    first, later = ROWS[:6], ROWS[6:] + [(20, "Guten tag", None, 1, None)]
    path = written(spark, tmp_path, first)
    assert {tuple(r) for r in exact_copies.exact_copies(spark, path, state).collect()} == expected(first)
    written(spark, tmp_path, later)
    assert {tuple(r) for r in exact_copies.exact_copies(spark, path, state).collect()} == expected(first + later)
    # Nothing new: the state is not counted twice.
    assert {tuple(r) for r in exact_copies.exact_copies(spark, path, state).collect()} == expected(first + later)


def test_repeated_and_missing_ids_keep_one_row_of_each_text(spark, tmp_path):
    rows = [(i, t, None, None, None) for i, t in [(None, "a"), (None, "A"), (3, "b"), (3, "b"), (None, "b"), (None, "c")]]
    found = exact_copies.exact_copies(spark, written(spark, tmp_path, rows)).collect()
    assert len(found) == 6
    kept = [(r.doc_id, r.keep_id, r.group_size) for r in found if r.kept]
    assert sorted(kept, key=str) == sorted([(None, None, 2), (3, 3, 3), (None, None, 1)], key=str)


def test_an_empty_table_has_no_copies(spark, tmp_path):
    assert exact_copies.exact_copies(spark, written(spark, tmp_path, [])).collect() == []
