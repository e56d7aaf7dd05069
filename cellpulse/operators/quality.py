"""Mandatory-field gates and the split of rejected rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields a call record needs before it may enter silver.
CDR_REQUIRED = ("cdr_id", "caller_msisdn", "start_timestamp", "cell_tower_id")
# Fields a KPI reading needs before it may enter silver.
KPI_REQUIRED = ("cell_id", "timestamp", "technology")

QUARANTINE_REASON = "null_mandatory_field"


def gate_condition(required) -> Column:
    """True when every required column is non-NULL (empty text counts as present)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])


def quality_gate(df: DataFrame, required=CDR_REQUIRED) -> DataFrame:
    """Rows whose required fields are all present; repeats kept, columns unchanged."""
    return df.filter(gate_condition(required))


def rejected_rows(df: DataFrame, required=CDR_REQUIRED) -> DataFrame:
    """Distinct rows failing the gate (identical rejects collapse, NULLs compare equal)."""
    return df.filter(~gate_condition(required)).distinct()


_HEX64 = r"^[0-9a-f]{64}$"


def silver_invariants(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """The documented silver invariants as (check_name, failing_rows, passed)."""
    bronze_rows = bronze.agg(F.count(F.lit(1))).scalar()
    s = silver.agg(
        F.count(F.lit(1)).alias("s"),
        F.count_if(~F.coalesce(F.col("caller_msisdn_hashed").rlike(_HEX64), F.lit(False))).alias("caller_bad"),
        F.count_if(F.col("callee_msisdn_hashed").isNotNull()
                   & ~F.col("callee_msisdn_hashed").rlike(_HEX64)).alias("callee_bad"))
    j = s.withColumn("b", bronze_rows)
    checks = F.array(
        F.struct(F.lit("silver_not_larger_than_bronze").alias("check_name"),
                 F.greatest(F.col("s") - F.col("b"), F.lit(0)).cast("long").alias("failing_rows")),
        F.struct(F.lit("caller_hash_is_64_hex").alias("check_name"),
                 F.col("caller_bad").cast("long").alias("failing_rows")),
        F.struct(F.lit("callee_hash_is_64_hex_or_null").alias("check_name"),
                 F.col("callee_bad").cast("long").alias("failing_rows")))
    return (j.select(F.inline(checks))
             .withColumn("passed", F.col("failing_rows") == 0))
