"""Subscribers' newest versions and their history, and the calls of their segments and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cellpulse.functions.numeric import MEAN_SCALE, count_where, quotient_rounded, ratio_rounded
from cellpulse.operators.cleaning import latest_per_key, tie_breakers

#: The caller's number without surrounding spaces: carried through cleaning, never stored.
CALLER = "caller_number"
#: Types of calls that are counted, and their columns.
CALL_TYPES = {"VOICE": "voice_calls", "DATA": "data_sessions", "SMS": "sms_count"}


def latest_customers(customers: DataFrame) -> DataFrame:
    """The newest version of each subscriber, whole and unchanged."""
    order = [F.col("updated_at").desc_nulls_last()] + tie_breakers(customers, ["subscriber_id", "updated_at"])
    return latest_per_key(customers, ["subscriber_id"], order)


#: What a subscriber's history follows.
CUSTOMER_STATE = ("plan_code", "segment", "home_region", "status")


def customer_periods(customers: DataFrame) -> DataFrame:
    """One row per period in which a subscriber's plan, segment, region and status stayed the same.

    Periods of a subscriber neither overlap nor leave gaps; the last has no ``valid_to``. A value
    that returns after a change begins a new period. Names, numbers and birth dates are not carried.
    """
    versions = customers.select("subscriber_id", "updated_at", *CUSTOMER_STATE).dropDuplicates(["subscriber_id", "updated_at"])
    in_time = Window.partitionBy("subscriber_id").orderBy("updated_at")
    state = F.struct(*CUSTOMER_STATE)
    changes = versions.withColumn("before", F.lag(state).over(in_time)).filter(~F.col("before").eqNullSafe(state))
    return (changes.select("subscriber_id", *CUSTOMER_STATE, F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_time).alias("valid_to"))
            .withColumn("is_current", F.col("valid_to").isNull()))


def number_owners(latest: DataFrame) -> DataFrame:
    """Segment and home region of each phone number's owner: the subscriber updated last, then the greatest id."""
    numbers = latest.withColumn(CALLER, F.trim("msisdn")).filter(F.col(CALLER).isNotNull())
    order = [F.col("updated_at").desc_nulls_last(), F.col("subscriber_id").desc_nulls_last()]
    return latest_per_key(numbers, [CALLER], order).select(CALLER, "segment", "home_region")


def segment_experience_daily(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """The nine daily customer-experience measures per customer segment and home region.

    ``calls`` are silver call records that still carry ``caller_number``. They are summed up by
    day and caller before they meet the subscribers, so a machine that makes a large part of all
    calls joins as one row a day. Calls without a subscriber stay, with both columns NULL.
    """
    exact = DecimalType(28, MEAN_SCALE)
    by_caller = calls.groupBy("event_date", CALLER, "caller_msisdn_hashed").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.sum(F.col("duration_sec").cast(exact)).alias("duration"), F.count("duration_sec").alias("durations"),
        F.sum(F.col("data_volume_mb").cast(exact)).alias("volume"), F.count("data_volume_mb").alias("volumes"),
        count_where(F.col("disconnect_reason") == "CONGESTION").alias("congestion"),
        count_where(F.col("roaming_flag")).alias("roaming_calls"),
        *[count_where(F.col("call_type") == kind).alias(name) for kind, name in CALL_TYPES.items()])
    groups = (by_caller.join(number_owners(latest_customers(customers)), CALLER, "left").groupBy("event_date", "segment", "home_region")
              .agg(F.count_distinct("caller_msisdn_hashed").alias("active_subscribers"), F.sum("total_calls").alias("total_calls"),
                   quotient_rounded(F.sum("duration"), F.sum("durations"), 1).alias("avg_call_duration_sec"),
                   F.sum("congestion").alias("congestion"), F.sum("roaming_calls").alias("roaming_calls"),
                   quotient_rounded(F.sum("volume"), F.sum("volumes"), 3).alias("avg_data_volume_mb"),
                   *[F.sum(name).alias(name) for name in CALL_TYPES.values()]))
    return groups.select("event_date", "segment", "home_region", "active_subscribers", "total_calls", "avg_call_duration_sec",
                         ratio_rounded("congestion", "total_calls", 2, 100).alias("network_drop_rate_pct"), "roaming_calls",
                         "avg_data_volume_mb", *CALL_TYPES.values())
