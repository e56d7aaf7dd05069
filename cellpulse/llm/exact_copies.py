"""Exact duplicates among documents, found by a stream that remembers every text it has seen.

The stream's state lives on disk and never expires. For each digest of a text it holds
the document that stays, where that document's content lies (file and row) and how many
rows had the digest. A row whose digest is known is a hit; the full bytes of all hits are
compared with the content held, so two texts never count as copies for their digest alone.

Only digests and places are kept in the state, and copies are counted before they are
shuffled, so a text that a third of all rows repeat costs no more than any other.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellpulse.llm.sieve import sift
from cellpulse.llm.staging import stage
from cellpulse.sources.lake import new_run_root

#: Groups with at least this share of all rows are joined by broadcast: there are at most a thousand.
LARGE_SHARE = 0.001
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every partition has a store; space reserved for each would add up.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text that is compared: A-Z in lower case, all else as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _rows(files: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """text, digest and place of each row; places are ordered by doc_id first, and no two are equal."""
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return (files.select(normalised(F.col("text")).alias("text"), place.alias("place"))
            .withColumn("digest", digest(F.col("text"))))


def remember(spark: SparkSession, path: str, schema: StructType, state: str,
             digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Read the files of ``path`` that ``state`` has not seen yet; return all it holds: digest, kept, copies.

    A run that was cut off is taken up where it stopped.
    """
    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/held/batch={batch}")

    # As a pattern, the path may also name a single file, which streams refuse by its plain name.
    pattern = f"{path[:-1]}[{path[-1]}]"
    held = (_rows(spark.readStream.schema(schema).parquet(pattern), digest)
            .groupBy("digest").agg(F.max("place").alias("kept"), F.count("*").alias("copies")))
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        query = (held.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True)
                 .option("checkpointLocation", f"{state}/checkpoint").start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # Both only ever grow, so the greatest are the latest.
    changes = spark.read.schema(held.schema).parquet(f"{state}/held")
    return changes.groupBy("digest").agg(F.max("kept").alias("kept"), F.max("copies").alias("copies"))


def _with_group(rows: DataFrame, groups: DataFrame, large: int) -> DataFrame:
    """``rows`` with kept and copies of their digest, both null where it has no group."""
    hot = groups.filter(F.col("copies") >= large).select("digest", F.struct("kept", "copies").alias("hot"))
    rest = groups.filter(F.col("copies") < large).select(F.col("digest").alias("key"), F.struct("kept", "copies").alias("cool"))
    # Rows that have found their group look for a key that no digest has, each for another one.
    key = F.when(F.col("hot").isNull(), F.col("digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("place").cast("string")))
    found = rows.join(F.broadcast(hot), "digest", "left").withColumn("key", key).join(rest, "key", "left")
    group = F.coalesce("hot", "cool")
    return found.select(*rows.columns, group["kept"].alias("kept"), group["copies"].alias("copies"))


def exact_copies(spark: SparkSession, path: str, state: str | None = None,
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The documents (doc_id, text) in the Parquet files of ``path``, each with the one that stays of its equals.

    Returns doc_id, keep_id (the largest doc_id among equal texts), group_size, kept and
    text_sha256 (of the text compared). Null texts equal empty ones. Rows that repeat a
    doc_id are rows of their own: of equal ones the last in order of file and row stays.
    A null doc_id stays only if no other is in its group. Other columns are not read.

    ``state`` is a folder of the caller's that later runs over a growing ``path`` go on
    from; without one, a new folder in the session's shared folder is used.
    """
    path = path.rstrip("/")
    wanted = spark.read.parquet(path).select("doc_id", "text").schema
    state = state or new_run_root(spark, "seen-texts")
    groups = stage(remember(spark, path, wanted, state, digest).filter("copies > 1"), "copied-texts")
    rows = _rows(spark.read.schema(wanted).parquet(path), digest)
    large = max(2, int(LARGE_SHARE * (groups.agg(F.sum("copies")).first()[0] or 0)))

    # All hits in full: equal texts meet before the shuffle, and the last of a digest is the content held.
    texts = sift(rows, "digest", groups).groupBy("digest", "text").agg(F.max("place").alias("last"))
    other = stage(texts.join(groups.select("digest", "kept"), "digest").filter(F.col("last") != F.col("kept"))
                  .select("digest", "text"), "other-texts")
    result = _with_group(rows.withColumn("text_sha256", sha256(F.col("text"))).drop("text"), groups, large)
    if not other.isEmpty():
        result = result.join(other.select("digest"), "digest", "left_anti").unionByName(_told_apart(rows, other))
    return result.select(
        "place.doc_id", F.coalesce("kept.doc_id", F.when(F.col("kept").isNull(), F.col("place.doc_id"))).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("place") == F.col("kept"), F.lit(True)).alias("kept"), "text_sha256")


def _told_apart(rows: DataFrame, other: DataFrame) -> DataFrame:
    """The rows of digests that different texts share, grouped by their full texts."""
    mixed = rows.join(other.select("digest").distinct(), "digest")
    groups = mixed.groupBy("digest", "text").agg(F.max("place").alias("kept"), F.count("*").alias("copies"))
    return (mixed.join(groups, ["digest", "text"])
            .select("digest", "place", sha256(F.col("text")).alias("text_sha256"), "kept", "copies"))


def mark_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    return exact_copies(spark, f"{source_dir.rstrip('/')}/documents.parquet")
