"""Silver tables: gated, pseudonymised, typed and one row per natural key.

``silver_cdr`` and ``silver_kpi`` are pure transformations of a bronze frame;
``refresh_silver_cdr`` / ``refresh_silver_kpi`` persist them into a lake with
quarantine, upsert by day and column tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellpulse.operators import cleaning, quality

CDR_KEY = ("cdr_id",)
KPI_KEY = ("cell_id", "timestamp")


def latest_calls(bronze: DataFrame, arrival: str = "landing_file") -> DataFrame:
    """Gate, dedup to the latest landed version per cdr_id, type and date; still with the raw numbers."""
    gated = quality.quality_gate(bronze, quality.CDR_REQUIRED)
    latest = cleaning.dedup_cdr(gated, arrival)
    return cleaning.add_event_time_parts(cleaning.normalise_cdr_types(latest), "start_timestamp")


def pseudonymised(calls: DataFrame) -> DataFrame:
    """``latest_calls`` with hashed numbers instead of the raw ones, the time parts last."""
    parts = ["event_date", "hour"]
    hashed = cleaning.pseudonymise(calls)
    return hashed.select(*[c for c in hashed.columns if c not in parts], *parts)


def silver_cdr(bronze: DataFrame, arrival: str = "landing_file") -> DataFrame:
    """Gate, dedup to the latest landed version per cdr_id, pseudonymise, type and date.

    Dedup runs before hashing so the window shuffles raw rows once; the hashed
    columns depend only on the surviving row, so the order does not change the
    result. Columns other than the two raw numbers pass through unchanged.
    """
    return pseudonymised(latest_calls(bronze, arrival))


def silver_kpi(bronze: DataFrame, arrival: str = "landing_file") -> DataFrame:
    """Gate, dedup per (cell_id, timestamp text), round rates and derive UTC date and hour."""
    gated = quality.quality_gate(bronze, quality.KPI_REQUIRED)
    latest = cleaning.dedup_kpi(gated, arrival)
    rounded = cleaning.round_kpi(latest)
    return cleaning.derive_time_parts(rounded, "timestamp")
