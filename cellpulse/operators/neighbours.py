"""Neighbouring cells, known from callers who move between them, and what anomalies look like around a cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CALL = ("start_timestamp", "cdr_id", "cell_tower_id")


def cell_moves(calls: DataFrame) -> DataFrame:
    """How often callers moved between two cells, in either direction: cell_a, cell_b (the greater name), moves.

    A move is two successive silver calls of one daily pseudonym on different cells. Each hour
    of a caller is ordered by itself, and then only its first and last call meet those of the
    caller's other hours, so a machine that calls all day is dealt to many tasks.
    """
    caller = "caller_msisdn_hashed"
    rows = calls.select(caller, "event_date", "hour", "cell_tower_id", F.struct(*CALL).alias("call"))
    within = Window.partitionBy(caller, "event_date", "hour").orderBy("call")
    inside = rows.select(F.lag("cell_tower_id").over(within).alias("before"), F.col("cell_tower_id").alias("after"))
    hours = rows.groupBy(caller, "event_date", "hour").agg(F.min("call").alias("first"), F.max("call").alias("last"))
    across = Window.partitionBy(caller).orderBy("event_date", "hour")
    between = hours.select(F.lag("last.cell_tower_id").over(across).alias("before"), F.col("first.cell_tower_id").alias("after"))
    return (inside.unionByName(between).filter(F.col("before") != F.col("after"))
            .groupBy(F.least("before", "after").alias("cell_a"), F.greatest("before", "after").alias("cell_b"))
            .agg(F.count("*").alias("moves")))


def anomaly_neighbourhood(anomalies: DataFrame, health: DataFrame, moves: DataFrame) -> DataFrame:
    """Each null-rate anomaly beside the neighbours of its cell that carried calls that day.

    ``neighbour_null_rate`` weighs them by their moves: close to the anomaly's own rate, the
    fault is the area's; far from it, the cell's. It is NULL where no neighbour carried calls.
    """
    ends = F.array(F.struct(F.col("cell_a").alias("cell_tower_id"), F.col("cell_b").alias("neighbour")),
                   F.struct(F.col("cell_b").alias("cell_tower_id"), F.col("cell_a").alias("neighbour")))
    # Daily rates carry four decimal places, so their weighted sum is exact in any order.
    rates = health.select("event_date", F.col("cell_tower_id").alias("neighbour"), F.col("null_rate_duration").cast("decimal(10,4)").alias("rate"))
    flagged = anomalies.select("event_date", F.col("cell_tower_id").alias("neighbour"), F.lit(True).alias("flagged"))
    around = (anomalies.select("event_date", "cell_tower_id").join(moves.select(F.inline(ends), "moves"), "cell_tower_id")
              .join(rates, ["event_date", "neighbour"]).join(flagged, ["event_date", "neighbour"], "left")
              .groupBy("event_date", "cell_tower_id")
              .agg(F.count("*").alias("neighbours"), F.sum("moves").alias("moves"),
                   F.sum(F.col("rate") * F.col("moves").cast("decimal(18,0)")).cast("double").alias("weighted"), F.count("flagged").alias("flagged_neighbours")))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (anomalies.select("event_date", "cell_tower_id", "observed_null_rate", "severity").join(around, ["event_date", "cell_tower_id"], "left")
            .select("event_date", "cell_tower_id", "observed_null_rate", "severity", zero("neighbours"), zero("moves"),
                    (F.col("weighted") / F.col("moves")).alias("neighbour_null_rate"), zero("flagged_neighbours")))
