"""Replay of the null-rate detector over every past day, beside what engineers noted that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.operators.anomaly import MIN_BASELINE_DAYS

#: Daily null rates carry four decimal places, so as whole numbers their sums are exact.
STEPS = 10_000


def scored_days(health: DataFrame, min_days: int = MIN_BASELINE_DAYS) -> DataFrame:
    """Every cell-day with its z-score against the cell's earlier days (NULL where it gets none).

    Running sums per cell give the growing baseline of every day in one pass; no day is compared
    with the days before it one by one.
    """
    earlier = Window.partitionBy("cell_tower_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    x = F.round(F.col("null_rate_duration") * STEPS).cast("decimal(20,0)")
    sums = (health.select("event_date", "cell_tower_id", x.alias("x"))
            .withColumns({"days": F.count(F.lit(1)).over(earlier), "n": F.count("x").over(earlier),
                          "total": F.sum("x").over(earlier), "squares": F.sum((F.col("x") * F.col("x")).cast("decimal(20,0)")).over(earlier)}))
    n = F.col("n").cast("double")
    # n * squares - total * total, exact: zero if and only if all earlier rates are equal.
    spread = (F.col("n").cast("decimal(8,0)") * F.col("squares").cast("decimal(22,0)")
              - F.col("total").cast("decimal(15,0)") * F.col("total").cast("decimal(15,0)")).cast("double")
    deviation = F.sqrt(spread / F.nullif(n * (n - 1), F.lit(0.0)))
    z = (F.col("x").cast("double") - F.col("total").cast("double") / F.nullif(n, F.lit(0.0))) / F.nullif(deviation, F.lit(0.0))
    return sums.select("event_date", "cell_tower_id", F.when(F.col("days") >= min_days, z).alias("z"))


def noted_cells(notes: DataFrame) -> DataFrame:
    """The cells that the parsed notes of each day name among their devices: event_date, cell_tower_id."""
    device = F.explode(F.split("devices", ","))
    return (notes.filter("file_date IS NOT NULL").select(F.col("file_date").alias("event_date"), device.alias("device"))
            .select("event_date", F.regexp_replace("device", r"^\s+|\s+$", "").alias("cell_tower_id")).distinct())


def null_rate_backtest(health: DataFrame, notes: DataFrame, min_days: int = MIN_BASELINE_DAYS) -> DataFrame:
    """One row per day: cells scored, flagged by severity, named in that day's notes, and both.

    Later days and their notes never change a day's row.
    """
    noted = noted_cells(notes).withColumn("noted", F.lit(True))
    size = F.abs("z")
    rows = scored_days(health, min_days).join(noted, ["event_date", "cell_tower_id"], "left")
    return rows.groupBy("event_date").agg(
        F.count("z").alias("scored_cells"), F.count_if(size >= 5).alias("p1_cells"),
        F.count_if((size >= 3) & (size < 5)).alias("p2_cells"), F.count_if((size >= 2) & (size < 3)).alias("p3_cells"),
        F.count("noted").alias("noted_cells"), F.count_if(F.col("noted") & (size >= 2)).alias("flagged_noted_cells"))
