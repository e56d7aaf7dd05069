"""Stretches in which a cell sent no radio readings, which the detectors cannot see."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.dates import text_instant_parts

#: Cells report once in each of a day's eight intervals.
INTERVAL_HOURS = 3
INTERVAL_SECONDS = INTERVAL_HOURS * 3600


def reporting_gaps(readings: DataFrame, calls: DataFrame) -> DataFrame:
    """Each gap in a cell's readings, with the silver ``calls`` that the cell carried meanwhile.

    A cell is watched from its first reading to the last interval that any cell reported.
    Readings without a cell or a readable time are ignored. Readings and calls are counted by
    cell and interval first; what lies between two reported intervals then has the same
    latest reported interval before it, so calls are never compared with gaps one by one.
    """
    day, hour = text_instant_parts("timestamp")
    interval = F.unix_date("day").cast("long") * (24 // INTERVAL_HOURS) + F.floor(F.col("hour") / INTERVAL_HOURS)
    reported = (readings.filter("cell_id IS NOT NULL").select("cell_id", day.alias("day"), hour.alias("hour")).filter("day IS NOT NULL")
                .select("cell_id", interval.alias("interval")))
    last = reported.agg(F.max("interval")).scalar()
    carried = (calls.select(F.col("cell_tower_id").alias("cell_id"), F.floor(F.unix_seconds("start_timestamp") / INTERVAL_SECONDS).alias("interval"))
               .groupBy("cell_id", "interval").agg(F.count("*").alias("calls")).filter(F.col("interval") <= last))
    both = (reported.distinct().select("cell_id", "interval", F.lit(0).cast("long").alias("calls"), F.col("interval").alias("reported"))
            .unionByName(carried.withColumn("reported", F.lit(None).cast("long"))))
    so_far = Window.partitionBy("cell_id").orderBy("interval").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Calls of a reported interval share its number, so only those of later ones fall into the gap.
    since = both.withColumn("since", F.max("reported").over(so_far)).filter("since IS NOT NULL")
    stretches = since.groupBy("cell_id", "since").agg(F.sum(F.when(F.col("interval") > F.col("since"), F.col("calls")).otherwise(0)).alias("calls"))
    following = F.lead("since").over(Window.partitionBy("cell_id").orderBy("since"))
    start, end = F.col("since") + 1, F.coalesce("following", last + 1)
    return (stretches.withColumn("following", following).filter(end > start)
            .select("cell_id", F.timestamp_seconds(start * INTERVAL_SECONDS).alias("gap_start"),
                    F.timestamp_seconds(end * INTERVAL_SECONDS).alias("gap_end"), (end - start).alias("missing_intervals"),
                    "calls", F.col("following").isNull().alias("still_silent")))
