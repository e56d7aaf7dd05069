"""Multi-party dialogues for chat training, rendered once from every speaker's side.

In a speaker's rendering that speaker is the assistant and all others are named
users; the spans of the speaker's own words mark what a model should learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpulse.llm.staging import stage, table

#: Roles that set the scene: they keep their name and have no side of their own.
NARRATORS = ("system",)
#: Turns of one part. Longer dialogues continue in further parts.
PART_TURNS = 128
UNNAMED = "someone"


def _parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Turns with their part: only dialogues of more than ``part_turns`` turns are cut, by the running count of turns.

    The long dialogues are sorted over all tasks; a turn's place in its dialogue is its
    place in its slice of that order and the turns of the slices before it.
    """
    long = (turns.groupBy("conv_id").agg(F.count("*").alias("n")).filter(F.col("n") > part_turns)
            .select(F.col("conv_id").alias("long_id")))
    same = turns["conv_id"].eqNullSafe(long["long_id"])
    order = ["conv_id", "turn", "speaker", "text"]
    ranged = stage(turns.join(long, same, "left_semi").repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "long-dialogues")
    # The upper bits of a place are the number of its slice.
    ranged = ranged.withColumn("slice", F.shiftright("place", 33))
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (ranged.groupBy("conv_id", "slice").agg(F.count("*").alias("n"), F.min("place").alias("start"))
              .select(F.col("conv_id").alias("slice_id"), F.col("slice").alias("slice_number"),
                      (F.col("start") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("origin")))
    inside = ranged["conv_id"].eqNullSafe(slices["slice_id"]) & (ranged["slice"] == slices["slice_number"])
    cut = ranged.join(slices, inside).withColumn("part", F.floor((F.col("place") - F.col("origin")) / part_turns))
    columns = ["conv_id", "turn", "speaker", "text", "part"]
    return (turns.join(long, same, "left_anti").withColumn("part", F.lit(0).cast("long")).select(*columns)
            .unionByName(cut.select(*columns)))


def _label(speaker: Column, side: Column, narrators) -> Column:
    return (F.when(speaker == side, F.lit("assistant")).when(speaker.isin(*narrators), speaker)
            .otherwise(F.concat(F.lit("user "), F.coalesce(speaker, F.lit(UNNAMED)))))


def render_sides(turns: DataFrame, narrators=NARRATORS, part_turns: int = PART_TURNS) -> DataFrame:
    """Dialogues (conv_id, turn, role, text) rendered for each speaker; ``role`` names the speaker.

    Returns conv_id, side (the speaker who is the assistant), part, text, and spans:
    start and end, in characters, of what the assistant says. Turns follow each other by
    turn number (null first), speaker and text. A row that repeats in all four columns
    counts once. A null role speaks as an unnamed user without a side; a null text is an
    empty turn; a null conv_id is a dialogue like any other. A dialogue with only
    narrators has no rendering. Other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", F.col("role").alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    distinct = stage(rows.distinct(), "dialogues")
    sides = (distinct.filter(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*narrators))
             .select(F.col("conv_id").alias("side_id"), F.col("speaker").alias("side")).distinct())
    parts = (_parts(distinct, part_turns).groupBy("conv_id", "part")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "speaker", "text")))
                  .alias("turns")))
    head = lambda t: F.concat(F.lit("<"), _label(t["speaker"], F.col("side"), narrators), F.lit(">\n"))
    # Each turn ends in a newline; ends holds where each turn's own words end.
    lengths = F.transform("turns", lambda t: F.length(head(t)) + F.length(t["text"]) + 1)
    ends = F.aggregate(lengths, F.array(F.lit(0)),
                       lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
    spans = F.filter(F.transform("turns", lambda t, i: F.when(t["speaker"] == F.col("side"), F.struct(
        (F.get("ends", i + 1) - 1 - F.length(t["text"])).alias("start"), (F.get("ends", i + 1) - 1).alias("end")))),
        lambda s: s.isNotNull())
    return (parts.join(sides, parts["conv_id"].eqNullSafe(sides["side_id"])).withColumn("ends", ends)
            .select("conv_id", "side", "part",
                    F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit("\n"))), "").alias("text"),
                    spans.alias("spans")))


def render_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation rendered from the side of each of its speakers."""
    return render_sides(table(spark, source_dir, "conversations"))
