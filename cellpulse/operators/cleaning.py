"""Row-level cleaning: pseudonyms, type repair, time parts, rounding, dedup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, NumericType, StringType

from cellpulse.functions.dates import text_instant_parts, utc_date, utc_hour
from cellpulse.functions.numeric import round_half_up
from cellpulse.functions.privacy import daily_pseudonym

PHONE_COLUMNS = ("caller_msisdn", "callee_msisdn")


def pseudonymise(df: DataFrame, columns=PHONE_COLUMNS, ts: str = "start_timestamp",
                 drop_raw: bool = True) -> DataFrame:
    """Add ``<col>_hashed`` daily pseudonyms and drop the raw numbers."""
    out = df.withColumns({f"{c}_hashed": daily_pseudonym(c, ts) for c in columns})
    return out.drop(*columns) if drop_raw else out


def _to_bool(c: Column, dtype) -> Column:
    if isinstance(dtype, BooleanType):
        return c
    if isinstance(dtype, StringType):
        t = F.lower(F.trim(c))
        return (F.when(t.isin("true", "1"), F.lit(True))
                 .when(t.isin("false", "0"), F.lit(False)))
    if isinstance(dtype, NumericType):
        return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))
    return c.try_cast("boolean")


def normalise_cdr_types(df: DataFrame) -> DataFrame:
    """Cast duration to int, volume to double and roaming flag to boolean, never failing.

    Typed input passes unchanged. Text durations are read as decimals and
    truncated toward zero; unreadable values become NULL.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    if "duration_sec" in types:
        dt = types["duration_sec"]
        c = F.col("duration_sec")
        if isinstance(dt, IntegerType):
            out["duration_sec"] = c
        else:
            # Decimal first: a direct cast of '12.7' to int is NULL under ANSI rules.
            out["duration_sec"] = c.try_cast("decimal(38,10)").try_cast("int")
    if "data_volume_mb" in types:
        dt = types["data_volume_mb"]
        out["data_volume_mb"] = F.col("data_volume_mb") if isinstance(dt, DoubleType) \
            else F.col("data_volume_mb").try_cast("double")
    if "roaming_flag" in types:
        out["roaming_flag"] = _to_bool(F.col("roaming_flag"), types["roaming_flag"])
    return df.withColumns(out)


def add_event_time_parts(df: DataFrame, ts: str = "start_timestamp") -> DataFrame:
    """Add ``event_date`` and ``hour`` (UTC) of a timestamp column."""
    return df.withColumns({"event_date": utc_date(ts), "hour": utc_hour(ts)})


def derive_time_parts(df: DataFrame, text: str = "timestamp") -> DataFrame:
    """Add UTC ``event_date`` and ``hour`` parsed from timestamp text; NULL when unparseable."""
    d, h = text_instant_parts(text)
    return df.withColumns({"event_date": d, "hour": h})


# KPI columns rounded in silver: rates to four places, throughputs to two.
KPI_ROUNDING = {
    "handover_success_rate": 4,
    "call_setup_success_rate": 4,
    "dl_prb_utilization": 4,
    "dl_throughput_mbps": 2,
    "ul_throughput_mbps": 2,
}


def round_kpi(df: DataFrame, places=None) -> DataFrame:
    """Round KPI rates and throughputs half away from zero; out-of-range values are kept."""
    places = places or KPI_ROUNDING
    return df.withColumns({c: round_half_up(c, p) for c, p in places.items() if c in df.columns})


def latest_per_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """One row per key: the first row under ``order``.

    Planned as a partitioned window with ``row_number() = 1``; Spark inserts a
    group limit before the shuffle, so repeated versions are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))


def tie_breakers(df: DataFrame, used) -> list[Column]:
    """The remaining columns, ascending with NULLs first: makes the survivor unique."""
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in set(used)]


def dedup_cdr(df: DataFrame, arrival: str = "landing_file") -> DataFrame:
    """One call record per ``cdr_id``: the most recently landed version.

    Rows tied on key and arrival are normally identical; if not, the remaining
    columns decide, so the result never depends on row order or partitioning.
    """
    order = [F.col(arrival).desc_nulls_last()] + tie_breakers(df, ["cdr_id", arrival])
    return latest_per_key(df, ["cdr_id"], order)


def dedup_kpi(df: DataFrame, arrival: str = "landing_file") -> DataFrame:
    """One KPI reading per (cell_id, timestamp text): latest landed, then smallest technology."""
    order = [F.col(arrival).desc_nulls_last(), F.col("technology").asc_nulls_last()] + \
        tie_breakers(df, ["cell_id", "timestamp", arrival, "technology"])
    return latest_per_key(df, ["cell_id", "timestamp"], order)
