"""Device traps: storms of flapping devices, link outages and the calls they hit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINK_DOWN, LINK_UP = "LINK_DOWN", "LINK_UP"
#: More traps than this in an hour make a storm.
STORM_TRAPS = 20
#: Later than any hour: where an outage that never closed ends.
NO_END = 2**40


def trap_time(event_time: str | Column = "event_time") -> Column:
    """The UTC second that a trap's time text begins with; NULL if it does not begin with one."""
    second = F.substring(event_time, 1, 19)
    return F.when(second.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$"),
                  F.try_to_timestamp(F.concat(second, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def distinct_traps(traps: DataFrame) -> DataFrame:
    """Each trap once, however often it was replayed."""
    return traps.dropDuplicates(["trap_id"])


def trap_storms(traps: DataFrame, threshold: int = STORM_TRAPS) -> DataFrame:
    """Devices and UTC hours with more than ``threshold`` traps, with their link-down and link-up traps."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(trap_time()) / 3600) * 3600)
    timed = distinct_traps(traps.filter("device_id IS NOT NULL").select("trap_id", "device_id", "event_time", "trap_type"))
    return (timed.withColumn("hour_start", hour).filter("hour_start IS NOT NULL").groupBy("device_id", "hour_start")
            .agg(F.count("*").alias("trap_count"), F.count_if(F.col("trap_type") == LINK_DOWN).alias("link_down_traps"),
                 F.count_if(F.col("trap_type") == LINK_UP).alias("link_up_traps"))
            .filter(F.col("trap_count") > threshold))


def link_outages(traps: DataFrame) -> DataFrame:
    """Outages of each device: from a link-down trap, when none is open, to the next link-up trap.

    Traps are taken by their time text, then ``trap_id``. All link-down traps with the same
    number of link-up traps before them belong to one outage, so no row has to wait for the
    one before it. Days are counted apart and added up, which deals a flapping device's traps
    to several tasks. Returns trap_id (the opening trap), device_id, cell_id (the greatest that
    any trap names for the device), started_at, ended_at (NULL while open) and down_traps.
    """
    columns = traps.select("trap_id", "device_id", "event_time", "trap_type")
    links = (distinct_traps(columns.filter(F.col("trap_type").isin(LINK_DOWN, LINK_UP) & F.col("device_id").isNotNull()))
             .withColumns({"at": trap_time(), "day": F.substring("event_time", 1, 10), "up": (F.col("trap_type") == LINK_UP).cast("long")})
             .filter("at IS NOT NULL"))
    earlier_days = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (links.groupBy("device_id", "day").agg(F.sum("up").alias("ups"))
            .select("device_id", "day", F.coalesce(F.sum("ups").over(earlier_days), F.lit(0)).alias("ups_before")))
    earlier = Window.partitionBy("device_id", "day").orderBy("event_time", "trap_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (links.withColumn("ups_today", F.coalesce(F.sum("up").over(earlier), F.lit(0))).join(days, ["device_id", "day"])
                .withColumn("outage", F.col("ups_before") + F.col("ups_today")))
    down = F.col("up") == 0
    outages = numbered.groupBy("device_id", "outage").agg(
        F.min(F.when(down, F.struct("event_time", "trap_id", "at"))).alias("first"),
        F.max(F.when(~down, F.col("at"))).alias("ended_at"), F.count_if(down).alias("down_traps"))
    cells = traps.groupBy("device_id").agg(F.max("cell_id").alias("cell_id"))
    return (outages.filter("first IS NOT NULL").join(cells, "device_id", "left")
            .select("first.trap_id", "device_id", "cell_id", F.col("first.at").alias("started_at"), "ended_at", "down_traps"))


MEASURES = ("calls", "missing_durations", "congestion_drops")


def _calls_before(points: DataFrame, calls: DataFrame) -> DataFrame:
    """For each point (cell, hour, at) the cell's calls before it, by the names of MEASURES.

    Calls are counted by cell and hour first. Only those in the very hour of a point are
    compared with it, so a busy cell is dealt to as many tasks as it has hours.
    """
    rows = calls.select(F.col("cell_tower_id").alias("cell"), F.floor(F.unix_seconds("start_timestamp") / 3600).alias("hour"),
                        F.col("start_timestamp").alias("called_at"), F.lit(1).alias("calls"),
                        F.col("duration_sec").isNull().cast("int").alias("missing_durations"),
                        F.coalesce(F.col("disconnect_reason") == "CONGESTION", F.lit(False)).cast("int").alias("congestion_drops"))
    hourly = rows.groupBy("cell", "hour").agg(*[F.sum(m).alias(m) for m in MEASURES])
    # Points are rows without calls among the hours of their cell.
    earlier = Window.partitionBy("cell").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    together = (hourly.withColumn("at", F.lit(None).cast("timestamp")).withColumn("point", F.lit(False))
                .unionByName(points.select("cell", "hour", "at", *[F.lit(0).cast("long").alias(m) for m in MEASURES], F.lit(True).alias("point"))))
    whole_hours = (together.withColumns({m: F.coalesce(F.sum(m).over(earlier), F.lit(0)) for m in MEASURES})
                   .filter("point").drop("point"))
    same_hour = (points.filter("at IS NOT NULL").join(rows, ["cell", "hour"]).filter("called_at < at")
                 .groupBy("cell", "hour", "at").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    return (whole_hours.unionByName(same_hour).groupBy("cell", "hour", "at").agg(*[F.sum(m).alias(m) for m in MEASURES]))


def outage_impact(outages: DataFrame, calls: DataFrame) -> DataFrame:
    """``outages`` with the calls that began on the device's cell during each.

    Adds calls, missing_durations and congestion_drops: 0 where there were none, NULL where the
    cell is unknown. They are what the cell had before the end less what it had before the start.
    """
    hour = F.floor(F.unix_seconds("at") / 3600)
    ends = F.array(F.struct(F.col("started_at").alias("at"), F.lit(-1).alias("sign")), F.struct(F.col("ended_at").alias("at"), F.lit(1).alias("sign")))
    edges = (outages.filter("cell_id IS NOT NULL").select("trap_id", F.col("cell_id").alias("cell"), F.inline(ends))
             .withColumn("hour", F.coalesce(hour, F.lit(NO_END))))
    before = _calls_before(edges.select("cell", "hour", "at").distinct(), calls)
    same = [edges[c].eqNullSafe(before[c]) for c in ("cell", "hour", "at")]
    impact = (edges.join(before, same[0] & same[1] & same[2], "left").groupBy("trap_id")
              .agg(*[F.sum(F.col("sign") * F.coalesce(m, F.lit(0))).cast("long").alias(m) for m in MEASURES]))
    return outages.join(impact, "trap_id", "left")


def traps_by_cell_day(traps: DataFrame, wanted: DataFrame, threshold: int = STORM_TRAPS) -> DataFrame:
    """All traps of each cell and day in ``wanted`` (cell_id, date), in order of time, and whether they lie in a storm.

    A trap that names no cell counts for every cell that other traps name with its device.
    Returns cell_id, date, traps and trap_storm.
    """
    once = distinct_traps(traps.select("trap_id", "event_time", "device_id", "trap_type", "severity", "cell_id"))
    cells = traps.filter("cell_id IS NOT NULL AND device_id IS NOT NULL").select("device_id", F.col("cell_id").alias("named_cell")).distinct()
    unnamed = once.filter("cell_id IS NULL").join(cells, "device_id").withColumn("cell_id", F.col("named_cell")).drop("named_cell")
    placed = (once.filter("cell_id IS NOT NULL").unionByName(unnamed).withColumn("date", F.substring("event_time", 1, 10))
              .join(wanted.select("cell_id", "date").distinct(), ["cell_id", "date"]))
    storms = trap_storms(traps, threshold).select("device_id", F.col("hour_start").alias("storm_hour"), F.lit(True).alias("storm"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(trap_time()) / 3600) * 3600)
    marked = placed.withColumn("storm_hour", hour).join(storms, ["device_id", "storm_hour"], "left")
    fields = ["trap_id", "event_time", "device_id", "trap_type", "severity"]
    ordered = F.array_sort(F.collect_list(F.struct("event_time", "trap_id", F.struct(*fields).alias("trap"))))
    return marked.groupBy("cell_id", "date").agg(F.transform(ordered, lambda t: t["trap"]).alias("traps"),
                                                 F.coalesce(F.bool_or("storm"), F.lit(False)).alias("trap_storm"))
