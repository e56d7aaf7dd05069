"""Hard negatives: rows of another label that score high with an anchor, but not as high as its positives.

Vectors are sorted by length and dealt to buckets. For each coordinate a bucket keeps its
vectors' directions in sorted order. A score that is asked for fixes how far a vector's
direction may be from the anchor's, and so, for the coordinates where the anchor is
largest, a range of values. Only vectors within all these ranges are scored, exactly, in
whole numbers. Buckets too short to reach the score are passed over.

The score asked for rises while a bucket is searched: it is the last of the best rows
found so far. Each bucket returns its own best rows, which then are ranked over all
buckets, so nothing depends on how the vectors were dealt.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpulse.llm.staging import stage

#: Vectors of a bucket, and anchors that visit it together.
BUCKET_VECTORS = 8192
BLOCK_ANCHORS = 1024
#: Buckets of a small table.
BUCKETS = 12
#: Coordinates whose ranges are intersected.
FOCUS = 5
#: Vectors scored first, to learn which score to ask for.
FIRST_SCORED = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores from 30 to 90 hundredths of the positive.
LEAST, MOST = 30, 90
ANY_SCORE = (-2**62, 2**62)


class _Bucket:
    """Vectors of one length class and one number of coordinates."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, whole: np.dtype):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(whole)
        lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.longest = lengths.max()
        directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0, kind="stable")
        self.values = np.take_along_axis(directions, self.order, axis=0)

    def _scores(self, places: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return (self.vectors[places] @ anchor.astype(self.vectors.dtype)).astype(np.int64)

    def _first(self, anchor: np.ndarray, fit: np.ndarray) -> np.ndarray:
        """Some fitting vectors that lie far out where the anchor does."""
        widest = np.abs(anchor).argmax()
        order = self.order[:, widest]
        order = order[fit[order]]
        return order[-FIRST_SCORED:] if anchor[widest] > 0 else order[:FIRST_SCORED]

    def _feasible(self, anchor: np.ndarray, score: int, fit: np.ndarray) -> np.ndarray:
        """All fitting vectors that may reach the score."""
        length = np.linalg.norm(anchor.astype(float))
        if score <= 0:
            return np.flatnonzero(fit)
        if score > length * self.longest * (1 + 1e-9):
            return np.empty(0, np.int64)
        apart = np.arccos(min(1.0, score / (length * self.longest))) + 1e-6
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        hits = np.zeros(len(self.ids), np.int8)
        for f in focus:
            angle = np.arccos(np.clip(anchor[f] / length, -1, 1))
            low, high = np.cos(min(np.pi, angle + apart)) - 1e-9, np.cos(max(0.0, angle - apart)) + 1e-9
            values = self.values[:, f]
            hits[self.order[np.searchsorted(values, low):np.searchsorted(values, high, "right"), f]] += 1
        return np.flatnonzero(fit & (hits == len(focus)))

    def best(self, anchor: np.ndarray, fit: np.ndarray, windows: list[tuple[int, int]], wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores that hold, for each window of scores, the ``wanted`` first fitting vectors (by score, then id)."""
        def pick(places, scores):
            ranked = np.lexsort((self.ids[places], -scores))
            chosen, ask = np.zeros(len(places), bool), []
            for low, high in windows:
                inside = ranked[(scores[ranked] >= low) & (scores[ranked] <= high)][:wanted]
                chosen[inside] = True
                ask.append(scores[inside[-1]] if len(inside) == wanted else low)
            return chosen, min(ask)

        some = self._first(anchor, fit)
        _, ask = pick(some, self._scores(some, anchor))
        places = self._feasible(anchor, int(ask), fit)
        scores = self._scores(places, anchor)
        places, scores = places[scores >= ask], scores[scores >= ask]
        chosen, _ = pick(places, scores)
        return self.ids[places[chosen]], scores[chosen]


def _matrix(table: pa.Table, column: str, length: int) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _search(same_label: bool, wanted: int):
    """For a block of anchors and a bucket: the best rows of the anchor's label, or of others within its windows."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "vec_id": [], "score": []}
        for size in np.intersect1d(anchors["size"].to_numpy(), rows["size"].to_numpy()):
            ours = anchors.filter(pa.array(anchors["size"].to_numpy() == size))
            theirs = rows.filter(pa.array(rows["size"].to_numpy() == size))
            queries, vectors = _matrix(ours, "vector", size), _matrix(theirs, "vector", size)
            # Doubles hold products exactly up to 2**53; beyond that, Python's integers do.
            bound = np.linalg.norm(queries.astype(float), axis=1).max() * np.linalg.norm(vectors.astype(float), axis=1).max()
            bucket = _Bucket(theirs["vec_id"].to_numpy(), theirs["label"].to_numpy(), vectors, np.dtype(float if bound < 2**53 else object))
            for anchor_id, label, query, windows in zip(ours["vec_id"].to_numpy(), ours["label"].to_numpy(), queries, ours["windows"].to_pylist()):
                fit = (bucket.labels == label) & (bucket.ids != anchor_id) if same_label else bucket.labels != label
                if not fit.any():
                    continue
                spans = [ANY_SCORE] if same_label else [(w["low"], w["high"]) for w in windows]
                ids, scores = bucket.best(query, fit, spans, wanted)
                found["anchor_id"].append(np.full(len(ids), anchor_id))
                found["vec_id"].append(ids)
                found["score"].append(scores)
        return pa.table({name: np.concatenate(parts) if parts else np.empty(0, np.int64) for name, parts in found.items()})
    return run


def _dealt(anchors: DataFrame, rows: DataFrame, buckets: int, same_label: bool, wanted: int) -> DataFrame:
    """What ``_search`` finds for every block of anchors and every bucket: anchor_id, vec_id, score."""
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    ours = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("bucket", upto(buckets))
    theirs = rows.withColumn("block", upto(blocks))
    return (ours.groupBy("bucket", "block").cogroup(theirs.groupBy("bucket", "block"))
            .applyInArrow(_search(same_label, wanted), "anchor_id long, vec_id long, score long"))


def _first(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and vector (each component times ``scale``, rounded down) of the rows of ``vectors`` that can be scored."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))


def hard_negatives(vectors: DataFrame, every: int = 100) -> DataFrame:
    """The hard negatives of each anchor (a row whose vec_id is divisible by ``every``) and each of its positives.

    ``vectors`` has vec_id, label (whole numbers) and embedding. An anchor's positives are its
    first five other rows of the same label, by inner product of the vectors in whole numbers,
    then by vec_id. Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score for the first ten rows of other labels that score 30 to 90 hundredths of
    the positive.

    Rows take no part if vec_id, label or vector is null, or if the vector is empty or holds a
    null or non-finite number. Vectors of different lengths have no score. Of rows that repeat
    a vec_id, the least by label and vector counts. Other columns are ignored. Scores must
    stay below 2**56.
    """
    rows = (whole_numbers(vectors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("row.label").cast("long").alias("label"),
                    "row.vector", F.size("row.vector").alias("size")))
    rows = stage(rows, "scored-vectors")
    buckets = max(BUCKETS, -(-rows.count() // BUCKET_VECTORS))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = stage(rows.repartitionByRange(buckets, length, "vec_id").withColumn("bucket", F.spark_partition_id()), "length-buckets")
    anchors = stage(rows.filter(F.col("vec_id") % every == 0).drop("bucket"), "anchors")

    none = F.array().cast("array<struct<low:long,high:long>>")
    best = _dealt(anchors.withColumn("windows", none), rows, buckets, True, POSITIVES)
    positives = stage(_first(best, ["anchor_id"], POSITIVES)
                      .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    positives = positives.withColumns({"low": F.expr(f"(positive_score * {LEAST} + 99) div 100"), "high": F.expr(f"positive_score * {MOST} div 100")})
    windows = (positives.filter("low <= high").groupBy("anchor_id").agg(F.collect_list(F.struct("low", "high")).alias("windows"))
               .withColumnRenamed("anchor_id", "vec_id"))
    found = _dealt(stage(anchors.join(windows, "vec_id"), "anchors"), rows, buckets, False, NEGATIVES)
    within = F.col("score").between(F.col("low"), F.col("high"))
    return (_first(found.join(positives, "anchor_id").filter(within), ["anchor_id", "positive_id"], NEGATIVES)
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
