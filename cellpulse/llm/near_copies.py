"""Near-duplicate documents by weighted minwise hashing with darts.

A text is a weighted set: its runs of five words, each as heavy as it is frequent.
Darts are thrown at every element's region by hashing, so equal regions of two
texts are hit by the same darts. Each dart names a coordinate of the signature and
an arrival time; the earliest dart of a coordinate is its value. Two texts agree
in a coordinate with the probability of their weighted Jaccard similarity, and
only as many darts are looked at as the signature needs, however long the text.

Signatures are cut into bands; texts that share a band are candidates and are
compared exactly. First two pivots of each bucket are compared with all others, which
settles most buckets. In those that still hold texts of different groups all remaining
texts are compared, block by block, so no candidate pair goes unseen.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.components import components
from cellpulse.llm.sieve import sift
from cellpulse.llm.staging import stage, table

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 16
ROWS = 4
COORDINATES = BANDS * ROWS
#: Darts looked at per text on average: enough to hit all coordinates in 98 of 100 texts at once.
DARTS = int(COORDINATES * (np.log(COORDINATES) + 4))
#: Texts of a bucket that all others are compared with first.
PIVOTS = 2
#: Texts of a block where a whole bucket is compared.
BLOCK_TEXTS = 800
REMEMBERED_WORDS = 400_000
_WORD = re.compile(r"\w+")


def _mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = self[word] = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest())
        return value


def cells(text: str | None, known: dict[str, int]) -> np.ndarray:
    """The text's weighted set as one hash per unit of weight: the n-th occurrence of a run is its n-th cell."""
    words = _WORD.findall(text.lower()) if text else []
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    n = max(1, len(hashes) - SHINGLE + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(hashes))):
        runs = _mix(runs ^ hashes[k:k + n], k)
    runs.sort()
    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    occurrence = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    return _mix(runs + occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _darts(regions: np.ndarray, until: float) -> tuple[np.ndarray, np.ndarray]:
    """All darts that hit the regions up to a time: their hashes and arrival times (a Poisson process each)."""
    found, times = [], []
    arrival, index = np.zeros(len(regions)), 0
    while len(regions):
        step = max(1, min(64, 4096 // len(regions)))
        hashes = np.stack([_mix(regions, index + i) for i in range(step)], axis=1)
        waits = -np.log(((hashes >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52)
        at = arrival[:, None] + np.cumsum(waits, axis=1)
        hit = at <= until
        found.append(hashes[hit])
        times.append(at[hit])
        open_ = hit[:, -1]
        regions, arrival, index = regions[open_], at[open_, -1], index + step
    return np.concatenate(found), np.concatenate(times)


def signature(regions: np.ndarray) -> np.ndarray:
    """For each coordinate the hash of the earliest dart that names it."""
    until = DARTS / len(regions)
    while True:
        hashes, times = _darts(regions, until)
        coordinate = (_mix(hashes, 99) % np.uint64(COORDINATES)).astype(np.int64)
        latest_first = np.argsort(-times, kind="stable")
        earliest = np.full(COORDINATES, -1)
        earliest[coordinate[latest_first]] = latest_first
        if earliest.min() >= 0:
            return hashes[earliest]
        until *= 2


def _sign(batches):
    known = _WordHashes()
    for batch in batches:
        digests, bands = [], []
        for text in batch.column(1).to_pylist():
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            regions = cells(text, known)
            if not len(regions):
                digests.append(None), bands.append(None)
                continue
            digests.append(hashlib.blake2b(regions.tobytes(), digest_size=16).digest())
            keys = np.arange(BANDS, dtype=np.uint64)
            for column in signature(regions).reshape(BANDS, ROWS).T:
                keys = _mix(keys ^ column)
            bands.append(keys.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "digest", "bands"])


def _cells(batches):
    known = _WordHashes()
    for batch in batches:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        found = [(cells(t, known) >> np.uint64(32)).astype(np.uint32).view(np.int32) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "cells"])


def _alike(buckets: DataFrame, pivots: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of a text and a pivot of its bucket that are this similar and not yet in one group.

    Texts meet their pivots by id first, so that contents travel once for each pair of them,
    not for each bucket that they share, and only similar pairs leave the join.
    """
    pairs = (buckets.join(pivots.select("bucket", F.col("doc_id").alias("pivot"), F.col("component").alias("pivot_component")), "bucket")
             .filter(F.col("component") != F.col("pivot_component")).select("doc_id", "pivot").distinct())
    others = contents.select(F.col("doc_id").alias("pivot"), F.col("cells").alias("pivot_cells"))
    together = F.size("cells") + F.size("pivot_cells")
    # common / (together - common) >= similarity, with common worked out once.
    enough = F.size(F.array_intersect("cells", "pivot_cells")) >= together * (similarity / (1 + similarity)) - 1e-6
    sizes = F.least(F.size("cells"), F.size("pivot_cells")) >= similarity * F.greatest(F.size("cells"), F.size("pivot_cells")) - 1e-6
    return (pairs.join(contents, "doc_id").join(others, "pivot").filter(sizes & enough)
            .select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct())


def _tie_block(table: pa.Table, similarity: float) -> pa.Table:
    """Ties the similar texts among those of two blocks: each to the first text that it reaches."""
    ids, n = table.column("doc_id").to_numpy(), table.num_rows
    lists = table.column("cells").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(n), sizes)
    _, place, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = times[place] > 1
    number = np.cumsum(times > 1) - 1
    owner, place = owner[shared], number[place[shared]]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int((times > 1).sum()), 4096):
        mine = (place >= start) & (place < start + 4096)
        has = np.zeros((n, 4096), np.float32)
        has[owner[mine], place[mine] - start] = 1
        common += has @ has.T
    alike = common >= (sizes[:, None] + sizes) * (similarity / (1 + similarity)) - 1e-3
    np.fill_diagonal(alike, True)
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before, label = label, np.where(alike, label, n).min(axis=1)
    tied = label != np.arange(n)
    return pa.table({"a": ids[label[tied]], "b": ids[tied]})


def _mixed(buckets: DataFrame) -> DataFrame:
    """The buckets that hold texts of different groups."""
    counts = buckets.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                           F.count("*").alias("n"))
    return stage(buckets.join(counts.filter("x != y").select("bucket", "n"), "bucket"), "near-buckets")


def _group(buckets: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """The components of the similar texts among those that share a bucket: node, component."""
    open_ = _mixed(buckets.withColumn("component", F.col("doc_id")))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(PIVOTS)).alias("slot")
    pivots = stage(open_.groupBy("bucket", slot).agg(F.min(F.struct("doc_id", "component")).alias("p"))
                   .select("bucket", "p.*"), "near-pivots")
    groups = stage(components(_alike(open_, pivots, contents, similarity)), "near-groups")
    left = (open_.select("bucket", "doc_id").join(pivots.select("bucket", "doc_id"), ["bucket", "doc_id"], "left_anti")
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    rows = (_mixed(left).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .select("bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "doc_id")
            .join(contents, "doc_id"))
    kind = contents.schema["doc_id"].dataType.simpleString()
    tied = rows.groupBy("bucket", "x", "y").applyInArrow(lambda t: _tie_block(t, similarity), f"a {kind}, b {kind}")
    known = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
    return stage(components(known.unionByName(tied.distinct())), "near-groups")


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` (doc_id, text) with the group of near copies that each belongs to.

    Returns doc_id, group_id (the smallest doc_id of the group) and kept (whether the
    document is that one). Texts are compared by their runs of five words, letter case
    and punctuation ignored; shorter texts are one run. Texts that are null or hold no
    word stand alone, as do rows without a doc_id. Rows that repeat a doc_id share a
    group. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stage(docs.select("doc_id", "text").mapInArrow(_sign, f"doc_id {kind}, digest binary, bands array<long>"),
                   "near-signatures")
    # Equal texts are represented by their smallest doc_id.
    usable = signed.filter(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    distinct = usable.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    buckets = distinct.select(F.col("first_id").alias("doc_id"), F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    buckets = stage(buckets.join(shared, "bucket"), "near-buckets")
    ids = buckets.select("doc_id").distinct()
    # Not a semi-join: Spark would move that below the sieve, and with it all texts.
    wanted = sift(docs.select("doc_id", "text"), "doc_id", ids).join(ids, "doc_id")
    contents = stage(wanted.mapInArrow(_cells, f"doc_id {kind}, cells array<int>"), "near-contents")
    groups = _group(buckets, contents, similarity)
    members = usable.join(distinct.select("digest", "first_id"), "digest").select("doc_id", "first_id")
    members = members.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    grouped = members.select("doc_id", F.coalesce("component", "first_id").alias("group_id"))
    apart = (signed.filter(F.col("digest").isNull() | F.col("doc_id").isNull())
             .select("doc_id", F.col("doc_id").alias("group_id")))
    return grouped.unionByName(apart).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))


def group_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_copies(table(spark, source_dir, "documents"))
