"""Triage of anomaly events, a whole table at a time.

Each lookup a single-request handler would make per anomaly (day context,
metric trends, matching notes) is a join here, so many anomalies are triaged
in one plan. Evidence sources are reduced to one row per cell before they are
joined back to the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cellpulse.operators.documents import search_notes
from cellpulse.operators.traps import traps_by_cell_day

# Keys an anomaly event must carry (a key holding null counts as present).
REQUIRED_KEYS = ("cell_id", "metric", "value", "date")
DEFAULT_SEVERITY = "P1"
INVALID_JSON = "Request body must be valid JSON"

_FIELDS = ("cell_id", "metric", "value", "z_score", "date", "severity")
_CORRUPT = "_corrupt_body"
_BODY_SCHEMA = StructType([StructField(f, StringType()) for f in _FIELDS]
                          + [StructField(_CORRUPT, StringType())])
_WRAPPED_SCHEMA = StructType([StructField("v", StringType()), StructField(_CORRUPT, StringType())])
# Strict JSON: no single quotes, unquoted names, NaN literals or control characters;
# text that does not parse is kept in the corrupt-record field.
_STRICT = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false",
           "allowNonNumericNumbers": "false", "allowUnquotedControlChars": "false",
           "allowNumericLeadingZeros": "false", "allowBackslashEscapingAnyCharacter": "false",
           "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}

CONTEXT_FIELDS = ("total_calls", "congestion_drops", "drop_rate_pct", "avg_duration_sec",
                  "null_rate_duration", "roaming_calls", "avg_data_volume_mb")
TREND_DAYS = 5
MAX_NOTES = 3


def _number(text):
    """Text that is a plain decimal number, as a double; NULL for any other text."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Validate anomaly event bodies and extract typed fields.

    A body (surrounding white space ignored) must be a strict JSON object.
    Otherwise ``valid`` is false with an error and NULL fields. Missing
    required keys are listed in order; a missing ``severity`` becomes P1.
    """
    text = F.regexp_replace(F.col(body), r"^\s+|\s+$", "")
    keys = F.json_object_keys(text)
    parsed = F.from_json(text, _BODY_SCHEMA, _STRICT)
    # The parser stops after the first complete value, so trailing content is
    # caught by parsing the body wrapped once as an array element and once as
    # an object value: no trailing text can close both wrappers.
    as_element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    as_value = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), _WRAPPED_SCHEMA, _STRICT)
    # An object (not an array or scalar) that also parses under the strict options.
    ok = (keys.isNotNull() & parsed.isNotNull() & parsed[_CORRUPT].isNull()
          & as_element.isNotNull() & as_value.isNotNull() & as_value[_CORRUPT].isNull())
    required = F.array(*[F.lit(k) for k in REQUIRED_KEYS])
    missing = F.filter(required, lambda k: ~F.array_contains(keys, k))
    listed = F.array_join(F.transform(missing, lambda k: F.concat(F.lit("'"), k, F.lit("'"))), ", ")
    error = (F.when(~ok | keys.isNull(), F.lit(INVALID_JSON))
              .when(F.size(missing) > 0, F.concat(F.lit("Missing required fields: ["), listed, F.lit("]"))))

    def v(field):
        return F.when(ok, parsed[field])

    out = requests.select(
        "request_id",
        (ok & (F.size(missing) == 0)).alias("valid"),
        error.alias("error"),
        F.when(ok, missing).alias("missing_keys"),
        v("cell_id").alias("cell_id"),
        v("metric").alias("metric"),
        _number(v("value")).alias("value"),
        _number(v("z_score")).alias("z_score"),
        v("date").alias("date"),
        F.when(ok, F.when(F.array_contains(keys, "severity"), parsed["severity"])
                    .otherwise(F.lit(DEFAULT_SEVERITY))).alias("severity"),
    )
    return out.withColumn("valid", F.coalesce(F.col("valid"), F.lit(False)))


def valid_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("valid"))


def triage_backlog(requests: DataFrame, findings: DataFrame) -> DataFrame:
    """Every posted anomaly once, with its retries and the first finding that answers it.

    Valid requests that agree in cell, metric and date are one anomaly. A finding of its cell and
    day answers it if it was detected no earlier than the first request; findings name no metric,
    so one may answer several anomalies. Anomalies without a date stay unanswered.
    """
    anomaly = ["cell_id", "metric", "date"]
    valid = valid_requests(validate_requests(requests)).select("request_id", *anomaly, "severity")
    posted = (valid.join(requests.select("request_id", "received_at"), "request_id").groupBy(*anomaly)
              .agg(F.count("*").alias("requests"), F.min("received_at").alias("first_received"),
                   F.min_by("severity", F.struct("received_at", "request_id")).alias("severity")))
    answers = findings.filter("event_date != ''").select(F.col("cell_id").alias("found_cell"), F.col("event_date").alias("found_date"),
                                                         F.struct("detected_at", "finding_id").alias("finding"))
    same = ((F.col("cell_id") == F.col("found_cell")) & (F.col("date") == F.col("found_date"))
            & (F.col("finding.detected_at") >= F.col("first_received")))
    waited = F.unix_micros("finding.detected_at") - F.unix_micros("first_received")
    return (posted.join(answers, same, "left").groupBy(*anomaly, "requests", "first_received", "severity").agg(F.min("finding").alias("finding"))
            .select(*anomaly, "requests", "first_received", "severity", "finding.finding_id",
                    F.floor(waited / 1_000_000).alias("seconds_to_report")))


def _request_day(date_text):
    c = F.col(date_text)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def anomaly_context(requests: DataFrame, health: DataFrame) -> DataFrame:
    """The flagged cell's daily health row for the anomaly's date, or an error when absent."""
    h = health.select(F.col("cell_tower_id").alias("_cell"), F.col("event_date").alias("_day"),
                      *CONTEXT_FIELDS, F.lit(True).alias("_found"))
    r = requests.select("request_id", "cell_id", "date", _request_day("date").alias("_req_day"))
    joined = r.join(h, (r["cell_id"] == h["_cell"]) & (r["_req_day"] == h["_day"]), "left")
    err = F.when(F.col("_found").isNull(),
                 F.concat(F.lit("No data found for "), F.coalesce(F.col("cell_id"), F.lit("None")),
                          F.lit(" on "), F.coalesce(F.col("date"), F.lit("None"))))
    return joined.select("request_id", "cell_id", "date", *CONTEXT_FIELDS, err.alias("error"))


def _cells(requests: DataFrame) -> DataFrame:
    return requests.select("cell_id").filter(F.col("cell_id").isNotNull()).distinct()


def cdr_cell_trend(requests: DataFrame, health: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """The newest ``days`` health rows of every requested cell, ranked 1 = newest."""
    cells = _cells(requests)
    h = health.withColumnRenamed("cell_tower_id", "cell_id").join(cells, "cell_id", "left_semi")
    w = Window.partitionBy("cell_id").orderBy(F.col("event_date").desc_nulls_last())
    return (h.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= days)
             .select("cell_id", "rank", "event_date", "total_calls", "drop_rate_pct",
                     "null_rate_duration", "avg_duration_sec"))


def kpi_cell_trend(requests: DataFrame, kpi_gold: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """The first ``days`` KPI rows (rows, not dates) of every requested cell, newest first."""
    cells = _cells(requests)
    g = kpi_gold.join(cells, "cell_id", "left_semi")
    w = Window.partitionBy("cell_id").orderBy(F.col("event_date").desc_nulls_last(),
                                               F.col("technology").asc_nulls_last())
    return (g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= days)
             .select("cell_id", "rank", "event_date", "technology", "avg_call_setup_success_rate",
                     "avg_handover_success_rate", "avg_dl_throughput_mbps"))


def _per_cell_array(df: DataFrame, key: str, fields, name: str) -> DataFrame:
    """Collapse ranked rows to one row per key with an array of structs in rank order."""
    packed = F.struct(F.col("rank").alias("_r"), *[F.col(f) for f in fields])
    arr = F.sort_array(F.collect_list(packed))
    return df.groupBy(key).agg(
        F.transform(arr, lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias(name))


def triage_evidence(requests: DataFrame, health: DataFrame, kpi_gold: DataFrame,
                    notes: DataFrame, days: int = TREND_DAYS, max_notes: int = MAX_NOTES) -> DataFrame:
    """The fixed investigation for every valid request: context, both trends and notes.

    ``requests`` are validated rows with ``valid`` true; ``notes`` has ``path``
    and ``text``. The note keyword is the request's ``keyword`` column when it
    has one (NULL falls back), otherwise its cell id.
    """
    ctx = anomaly_context(requests, health)
    ctx = ctx.select("request_id",
                     F.when(F.col("error").isNull(),
                            F.struct(*[F.col(c) for c in CONTEXT_FIELDS])).alias("context"),
                     F.col("error").alias("context_error"))
    cdr = _per_cell_array(cdr_cell_trend(requests, health, days), "cell_id",
                          ["event_date", "total_calls", "drop_rate_pct", "null_rate_duration",
                           "avg_duration_sec"], "cdr_trend")
    kpi = _per_cell_array(kpi_cell_trend(requests, kpi_gold, days), "cell_id",
                          ["event_date", "technology", "avg_call_setup_success_rate",
                           "avg_handover_success_rate", "avg_dl_throughput_mbps"], "kpi_trend")
    kw = F.col("cell_id")
    if "keyword" in requests.columns:
        kw = F.coalesce(F.col("keyword"), F.col("cell_id"))
    keyed = requests.withColumn("_keyword", kw)
    keywords = keyed.select(F.col("_keyword").alias("keyword")).filter(F.col("keyword").isNotNull()).distinct()
    found = search_notes(notes, keywords, max_notes=max_notes).filter(F.col("rank").isNotNull())
    nts = _per_cell_array(found.withColumnRenamed("keyword", "_keyword"), "_keyword",
                          ["file", "excerpt"], "notes")
    base = keyed.select("request_id", "cell_id", "metric", "value", "date", "severity", "_keyword")
    out = (base.join(ctx, "request_id", "left")
               .join(cdr, "cell_id", "left")
               .join(kpi, "cell_id", "left")
               .join(nts, "_keyword", "left"))

    def empty(name, like):
        return F.coalesce(F.col(name), F.array().cast(like))

    out = out.select(
        "request_id", "cell_id", "metric", "value", "date", "severity", "context", "context_error",
        empty("cdr_trend", cdr.schema["cdr_trend"].dataType).alias("cdr_trend"),
        empty("kpi_trend", kpi.schema["kpi_trend"].dataType).alias("kpi_trend"),
        empty("notes", nts.schema["notes"].dataType).alias("notes"))
    count = (F.col("context").isNotNull().cast("int") + (F.size("cdr_trend") > 0).cast("int")
             + (F.size("kpi_trend") > 0).cast("int") + (F.size("notes") > 0).cast("int"))
    return out.withColumn("evidence_count", count.cast("int")) \
              .withColumn("enough_evidence", F.col("evidence_count") >= 2)


def add_traps(evidence: DataFrame, traps: DataFrame) -> DataFrame:
    """``evidence`` with the device traps of each request's cell and day as a fifth source.

    ``trap_storm`` tells whether any of them falls in an hour in which its device sent unusually
    many. Both evidence columns count the new source. Replayed traps count once.
    """
    found = traps_by_cell_day(traps, evidence.select("cell_id", "date"))
    out = evidence.join(found, ["cell_id", "date"], "left")
    count = (F.col("evidence_count") + F.col("traps").isNotNull().cast("int")).cast("int")
    first = [c for c in evidence.columns if c not in ("evidence_count", "enough_evidence")]
    return (out.withColumn("evidence_count", count)
               .select(*first, F.coalesce("traps", F.array().cast(found.schema["traps"].dataType)).alias("traps"),
                       F.coalesce("trap_storm", F.lit(False)).alias("trap_storm"), "evidence_count",
                       (F.col("evidence_count") >= 2).alias("enough_evidence")))


def finding_rules() -> list[tuple[str, Column]]:
    """The rules that a finding must keep, in the order in which breaches are listed, and when each is broken."""
    confidence = F.col("confidence")
    known = confidence.isNotNull() & ~F.isnan("confidence") & confidence.between(0, 1)
    return [
        ("severity", ~F.coalesce(F.col("severity").isin("P1", "P2", "P3"), F.lit(False))),
        ("confidence", ~known),
        ("actions", ~F.coalesce(F.size("recommended_actions").between(3, 5), F.lit(False))),
        ("evidence", F.col("evidence_tools") < 2),
        ("unsupported_confidence", known & (confidence >= 0.9) & ~(F.col("has_trend") & F.col("has_notes"))),
    ]


def audit_findings(findings: DataFrame, health: DataFrame, kpi_gold: DataFrame, notes: DataFrame) -> DataFrame:
    """Every finding with the evidence that the lake holds for it and the triage rules that it breaks.

    ``has_context``: the cell has a health row on the event date; ``has_trend``: it has any daily
    row; ``has_notes``: a note names it. Each source is reduced to one row per cell (and day)
    before it is joined.
    """
    cells = _cells(findings)
    days = health.select(F.col("cell_tower_id").alias("cell_id"), F.col("event_date").alias("day"), F.lit(True).alias("has_context")).distinct()
    trend = (health.select(F.col("cell_tower_id").alias("cell_id")).unionByName(kpi_gold.select("cell_id")).distinct()
             .withColumn("has_trend", F.lit(True)))
    named = (search_notes(notes, cells.withColumnRenamed("cell_id", "keyword"), max_notes=1).filter("rank IS NOT NULL")
             .select(F.col("keyword").alias("cell_id"), F.lit(True).alias("has_notes")))
    found = (findings.withColumn("day", _request_day("event_date")).join(days, ["cell_id", "day"], "left")
             .join(trend, "cell_id", "left").join(named, "cell_id", "left"))
    sources = ("has_context", "has_trend", "has_notes")
    found = found.withColumns({c: F.coalesce(c, F.lit(False)) for c in sources})
    found = found.withColumn("evidence_tools", sum((F.col(c).cast("int") for c in sources), F.lit(0)))
    broken = F.filter(F.array(*[F.when(when, F.lit(name)) for name, when in finding_rules()]), lambda r: r.isNotNull())
    return (found.withColumn("violations", broken)
            .select("finding_id", *sources, "evidence_tools", "violations", (F.size("violations") == 0).alias("accepted")))
