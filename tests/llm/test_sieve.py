"""The sieve loses no wanted row and keeps most others out."""

from __future__ import annotations

from cellpulse.llm.sieve import sift


def test_all_wanted_and_few_others_pass(spark):
    rows = spark.range(100_000).selectExpr("id AS doc_id", "'x' AS sieve")
    wanted = spark.range(0, 200_000, 40).selectExpr("id AS doc_id")
    found = {r.doc_id for r in sift(rows, "doc_id", wanted).collect()}
    assert set(range(0, 100_000, 40)) <= found and len(found) < 2_600


def test_nothing_wanted(spark):
    assert sift(spark.range(10).withColumnRenamed("id", "doc_id"), "doc_id", spark.range(0).withColumnRenamed("id", "doc_id")).count() == 0
