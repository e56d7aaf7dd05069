"""Near-duplicate embeddings by sorted projection passes.

In each pass every vector gets a key of random hashes, the sides of random planes on which
it lies, and the vectors are sorted by it. Close vectors often share the leading hashes and
so lie side by side. A vector's window is the whole run that shares its leading hashes, not
a fixed number of neighbours, so a dense topic loses no more links than any other place.
Long runs are compared block by block. As the table grows, runs are kept short by more
hashes, and more passes make up for it: a pair at the least cosine is missed by all of them
with a probability of at most ``missed``, wherever it lies. With ``missed`` 0 every pair is
compared.

Links are verified by their exact cosine. A task reports only how many links each vector has
in it that no earlier pass has seen, and one vector that it hangs together with, never the
links themselves, so large groups stay small to pass on.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.components import components
from cellpulse.llm.staging import stage, table

COSINE = 0.95
#: Share of the pairs at the least cosine that all passes may miss.
MISSED = 1e-4
#: Vectors of a run on average; longer runs are cut into blocks of at most BLOCK_NUMBERS components.
RUN_VECTORS = 4096
BLOCK_NUMBERS = 2**23
#: Vectors on each side of one matrix product.
STEP = 1024


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(column: pa.ChunkedArray, length: int) -> np.ndarray:
    rows = column.combine_chunks().flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _tie(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Update ``least``, the least place that each place hangs together with, for links between places a and b."""
    while True:
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(least, high[apart], low[apart])
        while (least[least] != least).any():
            least[:] = least[least]


def passes(vectors: int, cosine: float, missed: float) -> tuple[int, int]:
    """How many passes to run over so many vectors, and how many leading hashes make a run."""
    hashes = max(0, math.ceil(math.log2(max(1, vectors) / RUN_VECTORS))) if missed else 0
    together = (1 - math.acos(cosine) / math.pi) ** hashes
    return (math.ceil(math.log(missed) / math.log1p(-together)), hashes) if hashes else (1, 0)


def _sorter(count: int, hashes: int):
    """Adds to each vector its leading hashes in every pass, as one number a pass."""
    def run(batches):
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            lengths = rows["length"].to_numpy()
            for length in np.unique(lengths):
                part = rows.filter(pa.array(lengths == length))
                planes = np.random.default_rng(int(length)).normal(size=(length, count * hashes))
                sides = (_units(part["embedding"], length) @ planes >= 0).reshape(part.num_rows, count, hashes)
                runs = (sides @ (1 << np.arange(hashes, dtype=np.int64))).astype(np.int32)
                offsets = np.arange(0, runs.size + 1, count, dtype=np.int32)
                yield from part.append_column("runs", pa.ListArray.from_arrays(offsets, runs.ravel())).to_batches()
    return run


def _compare(cosine: float):
    """For two blocks of a run, or one with itself: vec_id, near (its newly linked vectors) and tied (a vector of its group)."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        units, copies, blocks = _units(rows["embedding"], rows["length"][0].as_py()), rows["copies"].to_numpy(), rows["block"].to_numpy()
        runs = rows["runs"].combine_chunks().flatten().to_numpy().reshape(len(units), -1)
        alone = rows["first"][0] == rows["second"][0]
        split = len(units) if alone else np.searchsorted(blocks, rows["second"][0].as_py())
        near, least = np.zeros(len(units), np.int64), np.arange(len(units))
        for i in range(0, split, STEP):
            left = slice(i, min(i + STEP, split))
            for j in range(i if alone else split, len(units), STEP):
                linked = units[left] @ units[j:j + STEP].T >= cosine
                a, b = np.nonzero(np.triu(linked, 1) if i == j else linked)
                a, b = a + i, b + j
                for earlier in range(rows["pass"][0].as_py()):
                    new = runs[a, earlier] != runs[b, earlier]
                    a, b = a[new], b[new]
                np.add.at(near, a, copies[b])
                np.add.at(near, b, copies[a])
                _tie(least, a, b)
        some = np.flatnonzero(near)
        ids = rows["vec_id"].combine_chunks()
        return pa.table({"vec_id": ids.take(pa.array(some)), "near": near[some], "tied": ids.take(pa.array(least[some]))})
    return compare


def _links(distinct: DataFrame, cosine: float, missed: float) -> DataFrame:
    """What ``_compare`` finds in all runs of ``distinct`` (vec_id, embedding, copies)."""
    spark = distinct.sparkSession
    count, hashes = passes(distinct.count(), cosine, missed)
    rows = distinct.withColumn("length", F.size("embedding"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    rows = stage(rows.mapInArrow(_sorter(count, hashes), f"{kinds}, runs array<int>"), "vector-runs")
    run = ["length", "pass", "run"]
    # The more vectors a run has, the more blocks it is cut into and the larger they are.
    blocks = F.ceil(F.greatest(F.sqrt("n") / math.sqrt(RUN_VECTORS), F.col("n") * F.col("length") / BLOCK_NUMBERS))
    long_runs = stage(rows.select("length", F.posexplode("runs").alias("pass", "run")).groupBy(*run).agg(F.count("*").alias("n"))
                      .select(*run, blocks.alias("blocks")).filter("blocks > 1"), "long-runs")
    # Few runs are long, and being stored their size is known: Spark broadcasts them only while that is small.
    dealt = (rows.select("*", F.posexplode("runs").alias("pass", "run")).join(long_runs, run, "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(*run, F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                     "block", "vec_id", "copies", "embedding", "runs"))
    key = [*run, "first", "second"]
    id_kind = distinct.schema["vec_id"].dataType.simpleString()
    # With a number given, tasks are not merged for being small: they compute far more than they read.
    return (dealt.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *key).groupBy(*key)
            .applyInArrow(_compare(cosine), f"vec_id {id_kind}, near long, tied {id_kind}"))


def link_vectors(vectors: DataFrame, cosine: float = COSINE, missed: float = MISSED) -> DataFrame:
    """``vectors`` (vec_id, embedding) with n_links, component_id and kept.

    n_links counts the other vectors at ``cosine`` or more; component_id is the
    smallest vec_id reachable by links, and that vector is the one kept. Of the links at
    just ``cosine`` a share of at most ``missed`` is expected to be lost, of closer ones
    less; 0 compares every pair. Vectors that
    are null, empty or zero, or hold null or non-finite numbers, link with nothing, as
    do vectors of different lengths. Equal vectors are compared once. Rows without a
    vec_id are kept unlinked; other columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding", (_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).alias("usable"))
    distinct = stage(rows.filter("usable").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                     .select("vec_id", "embedding", "copies"), "vectors")
    links = stage(_links(distinct, cosine, missed), "vector-links")
    groups = components(links.select(F.col("vec_id").alias("a"), F.col("tied").alias("b"))).withColumnRenamed("node", "vec_id")
    near = links.groupBy("vec_id").agg(F.sum("near").alias("near"))
    classes = (distinct.join(groups, "vec_id", "left").join(near, "vec_id", "left")
               .select("embedding", F.coalesce("component", "vec_id").alias("component_id"),
                       (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links")))
    linked = rows.filter("usable").join(classes, "embedding").select("vec_id", "n_links", "component_id")
    apart = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(apart).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def link_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    return link_vectors(table(spark, source_dir, "embeddings"))
