"""Document fingerprints by winnowing.

Every run of GRAM characters is hashed, and of every WINDOW neighbouring hashes
the smallest is kept (the rightmost of equals), with its position. Two texts that
share a passage of GRAM + WINDOW - 1 characters therefore share a fingerprint hash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.staging import table

GRAM = 32
WINDOW = 32
#: Long texts are hashed in blocks of so many characters.
BLOCK = 1 << 20
_BASE = np.array([0x9E3779B97F4A7C15], np.uint64)


def _gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit hash of each run of ``gram`` characters, built up from runs of 1, 2, 4, ..."""
    run, factor, length = (codes.astype(np.uint64) + np.uint64(1)) * _BASE, _BASE, 1
    total, covered, left = None, 0, gram
    while left:
        if left & 1:
            if total is None:
                total = run
            else:
                n = len(run) - covered
                total = total[:n] * factor + run[covered:covered + n]
            covered += length
        left >>= 1
        if left:
            run = run[:len(run) - length] * factor + run[length:]
            factor, length = factor * factor, length * 2
    total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (total >> np.uint64(32))[:len(codes) - gram + 1]


def _window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """The position of each window's smallest hash, the rightmost of equals, each position once."""
    size = min(window, len(hashes))
    places = np.arange(len(hashes), dtype=np.uint64)
    least, length = hashes << np.uint64(32) | (np.uint64(0xFFFFFFFF) - places), 1
    while 2 * length <= size:
        least, length = np.minimum(least[:-length], least[length:]), 2 * length
    if length < size:
        least = np.minimum(least[:length - size], least[size - length:])
    where = (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
    return where[np.concatenate([[True], where[1:] != where[:-1]])]


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes (unsigned 32-bit) and their positions, in order of position.

    A text shorter than ``gram`` is one run; an empty one has no fingerprint.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = min(gram, len(codes))
    hashes, places = [], []
    for start in range(0, max(1, len(codes) - gram - window + 2), BLOCK):
        block = _gram_hashes(codes[start:start + BLOCK + gram + window - 2], gram)
        where = _window_minima(block, window)
        if places and places[-1][-1] == start + where[0]:
            where = where[1:]
        hashes.append(block[where].astype(np.uint32))
        places.append(start + where)
        if not len(where):
            hashes.pop(), places.pop()
    return np.concatenate(hashes), np.concatenate(places)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of two fingerprints' distinct hashes that they have in common; 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def fingerprint(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text) with n_chars, hashes and positions. Null texts count as empty."""
    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = [winnow(t, gram, window) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())),
                 pa.array([p for _, p in found], pa.list_(pa.int64()))],
                ["doc_id", "n_chars", "hashes", "positions"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_chars long, hashes array<long>, positions array<long>")


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) dealt out in blocks of neighbouring ids, each followed by the next block's first row.

    Returns block, ahead (whether the row is that first row), doc_id and text,
    sorted within each partition. The last block is followed by the first row of all.
    """
    spark = docs.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = [i / blocks for i in range(1, blocks)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", at, 10 * blocks)).first()[0] or []))
    block = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    rows = docs.select(F.coalesce(block, F.lit(0)).alias("block"), F.lit(False).alias("ahead"), "doc_id", "text")
    # One row per block reaches the driver: its smallest id.
    firsts = rows.groupBy("block").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("least")).orderBy("block").collect()
    before = spark.createDataFrame([(r["least"]["doc_id"], firsts[i - 1]["block"]) for i, r in enumerate(firsts)],
                                   "first_id long, block int")
    ahead = (docs.join(F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("first_id")))
             .select("block", F.lit(True).alias("ahead"), docs["doc_id"], docs["text"]))
    return (rows.unionByName(ahead).repartition("block")
            .sortWithinPartitions("block", "ahead", "doc_id", "text"))


def _compare(batches):
    """Each document against its edited text and the next document, as rows of neighbours stream by."""
    waiting, out = None, []

    def rows():
        for batch in batches:
            yield from zip(*(batch.column(i).to_pylist() for i in range(4)))

    def flush():
        columns = list(zip(*out))
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.list_(pa.int64())]
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
                 "positions"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    done = None
    for block, ahead, doc_id, text in rows():
        if ahead and block == done:
            continue  # a repeated id: only its first row follows the block
        text = text or ""
        mark, places = winnow(text)
        if waiting is not None:
            own_id, own, own_mark, own_places = waiting
            half = len(own) // 2
            edited = own[:len(own) - half] + text[:half]
            edited_mark = winnow(edited)[0]
            out.append((own_id, len(own), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                        own_mark.tobytes().hex(), edited_mark.tobytes().hex(),
                        likeness(own_mark, edited_mark), likeness(own_mark, mark), own_places))
            if len(out) == 1000:
                yield flush()
                out = []
        done = block if ahead else None
        waiting = None if ahead else (doc_id, text, mark, places)
    if out:
        yield flush()


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of each of ``docs`` (doc_id, text) and of the same text with its second half replaced.

    The second half (rounded down) gives way to the beginning of the next document in
    ascending doc_id; the first follows the last. Returns doc_id, n_chars, the edited
    text's SHA-256, both fingerprints (8 hex digits a hash) and how alike the
    document's fingerprint is to the edited text's and to the next document's, and where
    in the text each hash of its fingerprint lies. Null
    texts count as empty, null ids come first, and rows that share an id follow each
    other by text.
    """
    return with_next(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double, positions array<long>")


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited text's and with the next document's."""
    return compare_neighbours(table(spark, source_dir, "documents"))
