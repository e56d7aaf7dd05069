"""Persisted refreshes: silver upserts with quarantine, gold rebuilds, the daily job.

The daily job reads landing folders into bronze, then builds silver and
quarantine, then rebuilds gold, stopping at the first failing stage. The run
date and run time are parameters, never read from the clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import customers, documents, quality, rollups
from cellpulse.operators.cleaning import tie_breakers as _tie_breakers
from cellpulse.plans import silver
from cellpulse.sources.lake import Lake
from cellpulse.streaming import ingest

# Column tags marking the hashed numbers of the silver call table.
PII_TAGS = {
    "caller_msisdn_hashed": {"pii": "pseudonymised", "original_field": "caller_msisdn"},
    "callee_msisdn_hashed": {"pii": "pseudonymised", "original_field": "callee_msisdn"},
}

GOLD_HEALTH = "daily_network_health"
GOLD_KPI = "kpi_daily_performance"
GOLD_EXPERIENCE = "customer_experience_daily"


def tag_pii(df: DataFrame, tags=PII_TAGS) -> DataFrame:
    """Attach pseudonymisation tags as column metadata (stored in the Parquet footer)."""
    for col, meta in tags.items():
        if col in df.columns:
            df = df.withMetadata(col, meta)
    return df


def column_tags(df: DataFrame, keys=("pii", "original_field")) -> DataFrame:
    """One row per tagged column: column_name and the tag values."""
    spark = df.sparkSession
    rows = [(f.name, *[f.metadata.get(k) for k in keys]) for f in df.schema.fields
            if any(k in f.metadata for k in keys)]
    ddl = "column_name string, " + ", ".join(f"{k} string" for k in keys)
    return spark.createDataFrame(rows, ddl)


def _run_ts(run_ts) -> F.Column:
    if isinstance(run_ts, (_dt.datetime,)):
        run_ts = run_ts.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(run_ts)))


def quarantine_rejects(lake: Lake, bronze: DataFrame, required, table: str,
                       run_ts=None, arrival: str = "landing_file") -> int:
    """Append distinct gate failures not yet quarantined; returns rows added.

    Quarantine keeps raw values, phone numbers included, for reprocessing; it
    is not pseudonymised. CDR rejects carry the run time, KPI rejects do not.
    """
    stamp = {"quarantine_reason": F.lit(quality.QUARANTINE_REASON)}
    if run_ts is not None:
        stamp["quarantine_ts"] = _run_ts(run_ts)
    return lake.append_new_rows(quality.rejected_rows(bronze, required), "quarantine", table, stamp,
                                scope=arrival)


def _in_order(stored: DataFrame, like: DataFrame) -> DataFrame:
    """A stored table with the columns in the order they were computed.

    Reading a table stored by day puts the day column last.
    """
    have = set(stored.columns)
    return stored.select(*[c for c in like.columns if c in have],
                         *[c for c in stored.columns if c not in set(like.columns)])


class InvariantError(ValueError):
    """A silver invariant failed; the run stops before anything is merged."""


def check_silver_invariants(bronze: DataFrame, rows: DataFrame) -> None:
    """Fail when this run's silver rows break the documented invariants.

    Checked on the rows being merged (never more rows than the bronze rows
    they come from; hashed numbers are 64 hex digits), so the cost follows
    the run's data, not the whole table.
    """
    failed = quality.silver_invariants(bronze, rows).filter(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r['check_name']}={r['failing_rows']}" for r in failed)
        raise InvariantError(f"silver invariants failed: {detail}")


def refresh_silver_cdr(lake: Lake, bronze: DataFrame, run_ts, arrival: str = "landing_file",
                       touched_days: list | None = None) -> DataFrame:
    """Quarantine rejects, then upsert the gated, pseudonymised calls into ``silver.cdr``.

    The event days rewritten are appended to ``touched_days`` when given. Hashed numbers take more room
    than the rest of a call and do not compress, so calls are hashed where they are stored.
    """
    def finish(calls: DataFrame) -> DataFrame:
        return tag_pii(silver.pseudonymised(calls))

    quarantine_rejects(lake, bronze, quality.CDR_REQUIRED, "cdr", run_ts, arrival)
    with lake.written(silver.latest_calls(bronze, arrival), "cdr") as calls:
        rows = finish(calls)
        check_silver_invariants(bronze, rows)
        days = lake.upsert(calls, "silver", "cdr", silver.CDR_KEY, materialized=True, finish=finish,
                           order=[F.col(arrival).desc_nulls_last()] + _tie_breakers(rows, [*silver.CDR_KEY, arrival]))
    if touched_days is not None:
        touched_days.extend(days)
    return _in_order(lake.read("silver", "cdr"), rows)


def refresh_silver_kpi(lake: Lake, bronze: DataFrame, arrival: str = "landing_file",
                       touched_days: list | None = None) -> DataFrame:
    """Quarantine rejects, then upsert gated, rounded readings into ``silver.kpi``."""
    quarantine_rejects(lake, bronze, quality.KPI_REQUIRED, "kpi", arrival=arrival)
    rows = silver.silver_kpi(bronze, arrival)
    days = lake.upsert(rows, "silver", "kpi", silver.KPI_KEY,
                       order=[F.col(arrival).desc_nulls_last(), F.col("technology").asc_nulls_last()]
                       + _tie_breakers(rows, [*silver.KPI_KEY, arrival, "technology"]))
    if touched_days is not None:
        touched_days.extend(days)
    return _in_order(lake.read("silver", "kpi"), rows)


GOLD_TABLES = (GOLD_HEALTH, GOLD_KPI, GOLD_EXPERIENCE)


def refresh_gold(lake: Lake, tables=GOLD_TABLES) -> dict[str, DataFrame]:
    """Rebuild gold tables in full from silver, laid out by cell within each day."""
    s_cdr = lake.read("silver", "cdr")
    s_kpi = lake.read("silver", "kpi")
    built = {}
    if s_cdr is not None and GOLD_HEALTH in tables:
        built[GOLD_HEALTH] = rollups.daily_network_health(s_cdr)
        lake.overwrite(built[GOLD_HEALTH], "gold", GOLD_HEALTH,
                       partition_by=["event_date"], cluster_by=["cell_tower_id"])
    if s_cdr is not None and GOLD_EXPERIENCE in tables:
        built[GOLD_EXPERIENCE] = rollups.customer_experience_daily(s_cdr)
        lake.overwrite(built[GOLD_EXPERIENCE], "gold", GOLD_EXPERIENCE, partition_by=["event_date"])
    if s_kpi is not None and GOLD_KPI in tables:
        built[GOLD_KPI] = rollups.kpi_daily_performance(s_kpi)
        lake.overwrite(built[GOLD_KPI], "gold", GOLD_KPI,
                       partition_by=["event_date"], cluster_by=["cell_id", "technology"])
    return {name: _in_order(lake.read("gold", name), df) for name, df in built.items()}


GOLD_SEGMENTS = "segment_experience_daily"


def refresh_segment_experience(lake: Lake, bronze_cdr: DataFrame, bronze_customers: DataFrame,
                               arrival: str = "landing_file") -> DataFrame:
    """Rebuild the daily experience per customer segment and home region, data and schema.

    Silver holds no raw numbers, so the calls are cleaned anew from bronze with the caller's number
    beside its pseudonym. Only the sums per segment and region are stored.
    """
    calls = silver.silver_cdr(bronze_cdr.withColumn(customers.CALLER, F.trim("caller_msisdn")), arrival)
    table = customers.segment_experience_daily(calls, bronze_customers)
    lake.overwrite(table, "gold", GOLD_SEGMENTS)
    return _in_order(lake.read("gold", GOLD_SEGMENTS), table)


def refresh_silver_customers(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Store the customer history, without personal data.

    Built from all versions in bronze, so one that lands late corrects the periods stored before,
    and the order in which files arrive does not matter.
    """
    table = customers.customer_periods(bronze)
    lake.overwrite(table, "silver", "customers", cluster_by=["subscriber_id"])
    return lake.read("silver", "customers")


def refresh_silver_transcripts(lake: Lake, files: DataFrame) -> DataFrame:
    """Store the transcripts with phone numbers masked; a rerun changes nothing."""
    table = documents.mask_transcripts(documents.parse_transcripts(files))
    lake.overwrite(table, "silver", "transcripts")
    return lake.read("silver", "transcripts")


def _days_filter(days):
    listed = [d for d in days if d is not None]
    cond = F.col("event_date").isin(listed) if listed else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col("event_date").isNull()
    return cond


def refresh_gold_days(lake: Lake, cdr_days, kpi_days) -> None:
    """Recompute gold only for the event days a silver merge rewrote.

    Every gold table is keyed by day, so a day's rows depend only on that
    day's silver rows: reading those days (partition pruning) and replacing
    those gold days gives the same tables as a full rebuild, at the cost of
    the new data instead of the whole history.
    """
    missing = [t for t in GOLD_TABLES if lake.read("gold", t) is None]
    if missing:
        refresh_gold(lake, missing)
    if cdr_days and GOLD_HEALTH not in missing:
        s_cdr = lake.read("silver", "cdr").filter(_days_filter(cdr_days))
        lake.replace_days(rollups.daily_network_health(s_cdr).checkpoint(), "gold", GOLD_HEALTH,
                          cdr_days, cluster_by=["cell_tower_id"])
    if cdr_days and GOLD_EXPERIENCE not in missing:
        s_cdr = lake.read("silver", "cdr").filter(_days_filter(cdr_days))
        lake.replace_days(rollups.customer_experience_daily(s_cdr).checkpoint(), "gold", GOLD_EXPERIENCE,
                          cdr_days)
    if kpi_days and GOLD_KPI not in missing:
        s_kpi = lake.read("silver", "kpi").filter(_days_filter(kpi_days))
        lake.replace_days(rollups.kpi_daily_performance(s_kpi).checkpoint(), "gold", GOLD_KPI,
                          kpi_days, cluster_by=["cell_id", "technology"])


def cluster_health_by_cell(lake: Lake, health: DataFrame) -> DataFrame:
    """Store the health table by day with each day's files in cell order; read it back."""
    lake.overwrite(health, "gold", GOLD_HEALTH, partition_by=["event_date"], cluster_by=["cell_tower_id"])
    return _in_order(lake.read("gold", GOLD_HEALTH), health)


def changed_day_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Event days whose summed total_calls differ between two health tables (0 when absent)."""
    b = before.groupBy("event_date").agg(F.sum("total_calls").cast("long").alias("calls_before"))
    a = after.groupBy("event_date").agg(F.sum("total_calls").cast("long").alias("calls_after"))
    j = b.join(a, "event_date", "full_outer").fillna(0, ["calls_before", "calls_after"])
    return j.filter(F.col("calls_before") != F.col("calls_after")).orderBy("event_date")


def backfill_report(lake: Lake, first: DataFrame, late: DataFrame, run_ts) -> DataFrame:
    """Load ``first``, rebuild gold, then upsert ``late`` rows and rebuild again.

    Late and corrected records land in their own event day. Returns the days
    whose gold call totals changed.
    """
    refresh_silver_cdr(lake, first, run_ts)
    before = refresh_gold(lake, [GOLD_HEALTH])[GOLD_HEALTH].checkpoint()
    refresh_silver_cdr(lake, late, run_ts)
    after = refresh_gold(lake, [GOLD_HEALTH])[GOLD_HEALTH]
    return changed_day_totals(before, after)


GOLD_BEHIND = "gold_behind"
BRONZE_TABLES = ("cdr", "customers", "kpi", "snmp", "noc_notes", "transcripts")


def merge_new_bronze(lake: Lake, feed: str, merge) -> int:
    """Merge the bronze micro-batches a silver table has not merged yet; returns batches merged.

    Progress is recorded only after the merge succeeds. A failure in between
    re-merges the same batches on the next run, which the upsert makes harmless.
    """
    consumer = f"silver_{feed}"
    done = lake.progress(consumer)
    new_ids = [i for i in lake.batch_ids(ingest.BRONZE, feed) if i > done]
    if not new_ids:
        return 0
    merge(lake.read_batches(ingest.BRONZE, feed, new_ids))
    lake.set_progress(consumer, max(new_ids))
    return len(new_ids)


def run_daily_refresh(spark: SparkSession, lake: Lake, landing_root: str, run_date, run_ts) -> DataFrame:
    """The whole daily job: six bronze feeds, two silver tables, three gold tables.

    Silver merges only the bronze micro-batches it has not merged before, and
    gold recomputes only the days that merge rewrote, so a run costs the new
    data rather than the whole history. Returns one row per table written with
    its row count.
    """
    ingest.ingest_all(spark, lake, landing_root, run_date)
    # Marked before silver changes and cleared after gold: a run that finds the mark rebuilds gold in full.
    interrupted = lake.progress(GOLD_BEHIND) == 1
    if not interrupted:  # written anew, it could be lost halfway
        lake.set_progress(GOLD_BEHIND, 1)
    cdr_days, kpi_days = [], []
    merge_new_bronze(lake, "cdr", lambda rows: refresh_silver_cdr(
        lake, rows, run_ts, arrival="source_file", touched_days=cdr_days))
    merge_new_bronze(lake, "kpi", lambda rows: refresh_silver_kpi(
        lake, rows, arrival="source_file", touched_days=kpi_days))
    if interrupted:
        refresh_gold(lake)
    else:
        refresh_gold_days(lake, cdr_days, kpi_days)
    lake.set_progress(GOLD_BEHIND, 0)
    return layer_counts(spark, lake)


def layer_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Row counts of every table of the lake, as (table_name, rows)."""
    tables = [(f"bronze_{t}", "bronze", t, True) for t in BRONZE_TABLES] + [
        ("quarantine_cdr", "quarantine", "cdr", False), ("quarantine_kpi", "quarantine", "kpi", False),
        ("silver_cdr", "silver", "cdr", False), ("silver_kpi", "silver", "kpi", False),
        ("gold_network_health", "gold", GOLD_HEALTH, False),
        ("gold_kpi_performance", "gold", GOLD_KPI, False),
        ("gold_customer_experience", "gold", GOLD_EXPERIENCE, False)]
    parts = []
    for label, layer, name, batches in tables:
        df = lake.read(layer, name, batches=batches)
        if df is None:
            parts.append(spark.range(1).select(F.lit(label).alias("table_name"), F.lit(0).cast("long").alias("rows")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                           .select(F.lit(label).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
