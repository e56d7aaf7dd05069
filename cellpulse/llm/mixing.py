"""Mixing sources to target weights with fixed-size, unequal-probability samples.

A source whose target exceeds its size gives each document some whole copies;
what is left of the target is drawn by Pareto order sampling: each document gets
random odds, divided by the odds of its inclusion, and the documents with the
lowest quotients are taken until the words are reached. Inclusion grows with a
document's length, so long documents come early and the cut falls on short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpulse.llm.staging import stage, table

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 17
#: The order of a source is cut into so many slices, each summed before any is sorted.
SLICES = 4096


def word_count(text: Column) -> Column:
    """The runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Each source's size and target in words: source, number, documents, source_size, target.

    Sources in ascending order, null last, take the weights in turn and share the
    size of the whole by them. No target exceeds ``max_copies`` times its source;
    the excess goes to the others by weight.
    """
    # One row per source from here on.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    weighted = (sources.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
                .withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_copies))
    # Sources in the order in which they reach their limit; each row holds the level of words per
    # weight if exactly the sources before it are at their limits. The true level is the highest.
    onward = (Window.orderBy(F.col("limit") / F.col("weight"), "number")
              .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    capped = F.sum("limit").over(everything) - F.sum("limit").over(onward)
    level = (F.sum("source_size").over(everything) - capped) / F.sum("weight").over(onward)
    return (weighted.withColumn("level", level)
            .withColumn("target", F.least(F.max("level").over(everything) * F.col("weight"), F.col("limit").cast("double")))
            .select("source", "number", "documents", "source_size", "target"))


def _draw(seed: int) -> Column:
    """A document's place in the order of its source, from 0 to 1; the lowest are taken first."""
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**52)) + 0.5) / float(2**52)
    length = F.col("size") * F.col("documents") / F.col("source_size")
    included = F.pow(1 - F.col("part"), -length) - 1
    quotient = chance / (1 - chance) / included
    return F.when((F.col("part") > 0) & (F.col("size") > 0), F.coalesce(quotient / (1 + quotient), F.lit(0.0))).otherwise(1.0)


def plan_mix(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """How each source is taken: its target, whole copies and the last draw that gets one copy more.

    ``sizes`` has doc_id, source and size (words).
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = stage(source_targets(sizes, weights, max_copies).withColumn("copies", F.floor(ratio))
                    .withColumn("part", ratio - F.col("copies")), "mix-sources")
    drawn = (_with_source(sizes, sources)
             .select("number", "doc_id", "size", (F.col("part") * F.col("source_size")).alias("wanted"),
                     _draw(seed).alias("draw"))
             .filter(F.col("draw") < 1).withColumn("slice", F.floor(F.col("draw") * SLICES)))
    earlier = Window.partitionBy("number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (drawn.groupBy("number", "slice", "wanted").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .filter(F.col("before") <= F.col("wanted")))
    # Only the slice in which a source reaches its words has to be sorted.
    last = (slices.groupBy("number").agg(F.max_by(F.struct("slice", "before"), "slice").alias("last"))
            .select("number", "last.slice", "last.before"))
    running = Window.partitionBy("number").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("size").over(running) - F.col("size") / 2
    cut = (drawn.join(last, ["number", "slice"]).withColumn("taken", reached <= F.col("wanted"))
           .groupBy("number", "slice").agg(F.max(F.when(F.col("taken"), F.col("draw"))).alias("taken_draw"))
           .select("number", F.coalesce("taken_draw", F.col("slice") / SLICES).alias("last_draw")))
    return stage(sources.join(cut, "number", "left").fillna(-1.0, ["last_draw"]), "mix-plan")


def _with_source(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``sized`` with the columns of its source's row."""
    named = sources.withColumnRenamed("source", "planned_source")
    return sized.join(named, sized["source"].eqNullSafe(named["planned_source"])).drop("planned_source")


def copies_taken(sized: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """``sized`` (doc_id, source, size and any others) with source_size, target and copies."""
    copies = F.col("copies") + (_draw(seed) <= F.col("last_draw")).cast("long")
    return (_with_source(sized, plan).withColumn("copies", copies)
            .select(*sized.columns, "source_size", "target", "copies"))


def mix(docs: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """How often the mix takes each of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size, source_size, target (of the source), copies and
    taken (words). The draw depends only on ``seed`` and doc_id, so reruns agree and
    rows that repeat a doc_id share its fate. Null sources form one source; null and
    empty texts have size 0 and only come in whole copies. Other columns are ignored.
    """
    sizes = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return (copies_taken(sizes, plan_mix(sizes, weights, max_copies, seed), seed)
            .withColumn("taken", F.col("copies") * F.col("size")))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents with sources weighted 5, 2, 1 in turn, none taken more than three times."""
    return (mix(table(spark, source_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def take(docs: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """The mixed documents themselves: the rows of ``docs``, all columns, as often as the mix takes them."""
    sizes = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = plan_mix(sizes, weights, max_copies, seed)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    copies = copies_taken(sized, plan, seed).filter(F.col("copies") > 0)
    return copies.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
