"""Expected results as SQL (DuckDB dialect): what the jobs in ``jobs`` return.

Each constant reads the raw tables registered as views under their own names
and computes the same result as the job of the same name, written
independently as plain SQL. Means are exact decimal sums divided by the count;
rounding goes through the shortest decimal form of the double, half away from
zero, as in the jobs.
"""

from __future__ import annotations


def _r(x: str, n: int) -> str:
    return f"CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,20)), {n}) AS DOUBLE)"


def _mean(x: str) -> str:
    return f"(CAST(sum(CAST(({x}) AS DECIMAL(28,10))) AS DOUBLE) / NULLIF(count({x}), 0))"


def _rounded_mean(x: str, n: int, factor: int = 1) -> str:
    """The mean rounded half away from zero in whole numbers of ten-thousand-millionths."""
    total = f"sum(CAST(CAST(({x}) AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) * {factor})"
    steps = f"((2 * abs({total}) * {10 ** n} + count({x}) * 10000000000) // NULLIF(2 * count({x}) * 10000000000, 0))"
    return f"CAST(sign({total}) * {steps} / {10 ** n}.0 AS DOUBLE)"


def _utc_day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


CDR_GATE = ("cdr_id IS NOT NULL AND caller_msisdn IS NOT NULL AND start_timestamp IS NOT NULL "
            "AND cell_tower_id IS NOT NULL")
KPI_GATE = "cell_id IS NOT NULL AND \"timestamp\" IS NOT NULL AND technology IS NOT NULL"

_TS_RE = r"^(\d{4}-\d{2}-\d{2})(T(\d{2}):(\d{2}):(\d{2})Z| (\d{2}):(\d{2}):(\d{2}))$"

SILVER_CDR_CTE = f"""
gated_cdr AS (SELECT * FROM cdr_records WHERE {CDR_GATE}),
latest_cdr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cdr_id ORDER BY landing_file DESC, caller_msisdn NULLS FIRST, callee_msisdn NULLS FIRST,
        call_type NULLS FIRST, start_timestamp NULLS FIRST, duration_sec NULLS FIRST, cell_tower_id NULLS FIRST,
        disconnect_reason NULLS FIRST, roaming_flag NULLS FIRST, data_volume_mb NULLS FIRST) AS rn
    FROM gated_cdr)
  WHERE rn = 1),
silver_cdr AS (
  SELECT * EXCLUDE (caller_msisdn, callee_msisdn),
    sha256(caller_msisdn || strftime(timezone('UTC', start_timestamp), '%Y-%m-%d')) AS caller_msisdn_hashed,
    sha256(callee_msisdn || strftime(timezone('UTC', start_timestamp), '%Y-%m-%d')) AS callee_msisdn_hashed,
    {_utc_day('start_timestamp')} AS event_date,
    CAST(hour(timezone('UTC', start_timestamp)) AS INTEGER) AS hour
  FROM latest_cdr)"""

SILVER_KPI_CTE = f"""
gated_kpi AS (SELECT * FROM kpi_readings WHERE {KPI_GATE}),
latest_kpi AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cell_id, "timestamp" ORDER BY landing_file DESC, technology ASC,
        dl_throughput_mbps NULLS FIRST, ul_throughput_mbps NULLS FIRST, handover_success_rate NULLS FIRST,
        call_setup_success_rate NULLS FIRST, dl_prb_utilization NULLS FIRST, interference_level_dbm NULLS FIRST,
        rrc_connected_users NULLS FIRST) AS rn
    FROM gated_kpi)
  WHERE rn = 1),
silver_kpi AS (
  SELECT cell_id, "timestamp", technology,
    {_r('dl_throughput_mbps', 2)} AS dl_throughput_mbps,
    {_r('ul_throughput_mbps', 2)} AS ul_throughput_mbps,
    {_r('handover_success_rate', 4)} AS handover_success_rate,
    {_r('call_setup_success_rate', 4)} AS call_setup_success_rate,
    {_r('dl_prb_utilization', 4)} AS dl_prb_utilization,
    interference_level_dbm, rrc_connected_users, landing_file,
    CASE WHEN regexp_matches("timestamp", '{_TS_RE}')
              AND TRY_CAST(regexp_extract("timestamp", '{_TS_RE}', 1) AS DATE) IS NOT NULL
         THEN TRY_CAST(regexp_extract("timestamp", '{_TS_RE}', 1) AS DATE) END AS event_date,
    CASE WHEN regexp_matches("timestamp", '{_TS_RE}')
              AND TRY_CAST(regexp_extract("timestamp", '{_TS_RE}', 1) AS DATE) IS NOT NULL
         THEN CAST(substr("timestamp", 12, 2) AS INTEGER) END AS hour
  FROM latest_kpi)"""

HEALTH_CTE = SILVER_CDR_CTE + f""",
health AS (
  SELECT event_date, cell_tower_id,
    count(*)::BIGINT AS total_calls,
    sum(CAST(disconnect_reason = 'CONGESTION' AS INTEGER))::BIGINT AS congestion_drops,
    {_r("sum(CAST(disconnect_reason = 'CONGESTION' AS INTEGER)) * 100.0 / count(*)", 2)} AS drop_rate_pct,
    {_rounded_mean('duration_sec', 1)} AS avg_duration_sec,
    {_r("count_if(duration_sec IS NULL) * 1.0 / count(*)", 4)} AS null_rate_duration,
    sum(CAST(roaming_flag AS INTEGER))::BIGINT AS roaming_calls,
    {_rounded_mean('data_volume_mb', 3)} AS avg_data_volume_mb,
    count(DISTINCT call_type)::BIGINT AS distinct_call_types
  FROM silver_cdr GROUP BY event_date, cell_tower_id)"""

KPI_GOLD_CTE = SILVER_KPI_CTE + f""",
kpi_gold AS (
  SELECT event_date, cell_id, technology,
    {_rounded_mean('dl_throughput_mbps', 2)} AS avg_dl_throughput_mbps,
    {_rounded_mean('ul_throughput_mbps', 2)} AS avg_ul_throughput_mbps,
    {_rounded_mean('handover_success_rate', 4)} AS avg_handover_success_rate,
    {_rounded_mean('call_setup_success_rate', 4)} AS avg_call_setup_success_rate,
    {_r('min(call_setup_success_rate)', 4)} AS min_call_setup_success_rate,
    {_rounded_mean('dl_prb_utilization', 4)} AS avg_prb_utilization,
    {_rounded_mean('interference_level_dbm', 2)} AS avg_interference_dbm,
    max(rrc_connected_users)::BIGINT AS peak_connected_users
  FROM silver_kpi GROUP BY event_date, cell_id, technology)"""

CDR_QUALITY_GATE_SQL = f"SELECT * FROM cdr_records WHERE {CDR_GATE}"
KPI_QUALITY_GATE_SQL = f"SELECT * FROM kpi_readings WHERE {KPI_GATE}"

DEDUP_CDR_SQL = f"WITH {SILVER_CDR_CTE} SELECT * FROM latest_cdr"
DEDUP_KPI_SQL = f"WITH {SILVER_KPI_CTE} SELECT * FROM latest_kpi"

PSEUDONYMS_SQL = """
SELECT cdr_id, start_timestamp,
  sha256(caller_msisdn || strftime(timezone('UTC', start_timestamp), '%Y-%m-%d')) AS caller_msisdn_hashed,
  sha256(callee_msisdn || strftime(timezone('UTC', start_timestamp), '%Y-%m-%d')) AS callee_msisdn_hashed
FROM cdr_records"""

TYPED_CDR_SQL = "SELECT cdr_id, duration_sec, data_volume_mb, roaming_flag FROM cdr_records"

KPI_TIME_PARTS_SQL = f"""
SELECT cell_id, "timestamp", technology,
  CASE WHEN regexp_matches("timestamp", '{_TS_RE}')
       THEN TRY_CAST(regexp_extract("timestamp", '{_TS_RE}', 1) AS DATE) END AS event_date,
  CASE WHEN regexp_matches("timestamp", '{_TS_RE}')
            AND TRY_CAST(regexp_extract("timestamp", '{_TS_RE}', 1) AS DATE) IS NOT NULL
       THEN CAST(substr("timestamp", 12, 2) AS INTEGER) END AS hour
FROM kpi_readings"""

ROUNDED_KPI_SQL = f"""
SELECT cell_id, "timestamp", technology,
  {_r('handover_success_rate', 4)} AS handover_success_rate,
  {_r('call_setup_success_rate', 4)} AS call_setup_success_rate,
  {_r('dl_prb_utilization', 4)} AS dl_prb_utilization,
  {_r('dl_throughput_mbps', 2)} AS dl_throughput_mbps,
  {_r('ul_throughput_mbps', 2)} AS ul_throughput_mbps
FROM kpi_readings"""

SILVER_CDR_SQL = f"WITH {SILVER_CDR_CTE} SELECT * FROM silver_cdr"
SILVER_KPI_SQL = f"WITH {SILVER_KPI_CTE} SELECT * FROM silver_kpi"

DAILY_NETWORK_HEALTH_SQL = f"WITH {HEALTH_CTE} SELECT * FROM health"
KPI_DAILY_PERFORMANCE_SQL = f"WITH {KPI_GOLD_CTE} SELECT * FROM kpi_gold"

CUSTOMER_EXPERIENCE_SQL = f"""
WITH {SILVER_CDR_CTE}
SELECT event_date,
  count(DISTINCT caller_msisdn_hashed)::BIGINT AS active_subscribers,
  count(*)::BIGINT AS total_calls,
  {_rounded_mean('duration_sec', 1)} AS avg_call_duration_sec,
  {_r("sum(CAST(disconnect_reason = 'CONGESTION' AS INTEGER)) * 100.0 / count(*)", 2)} AS network_drop_rate_pct,
  sum(CAST(roaming_flag AS INTEGER))::BIGINT AS roaming_calls,
  {_rounded_mean('data_volume_mb', 3)} AS avg_data_volume_mb,
  sum(CAST(call_type = 'VOICE' AS INTEGER))::BIGINT AS voice_calls,
  sum(CAST(call_type = 'DATA' AS INTEGER))::BIGINT AS data_sessions,
  sum(CAST(call_type = 'SMS' AS INTEGER))::BIGINT AS sms_count
FROM silver_cdr GROUP BY event_date"""

CDR_DAILY_PROFILE_SQL = f"""
WITH {SILVER_CDR_CTE}
SELECT event_date, count(*)::BIGINT AS total_calls, count_if(duration_sec IS NULL)::BIGINT AS null_duration,
  {_rounded_mean('duration_sec', 1)} AS avg_duration_sec
FROM silver_cdr GROUP BY event_date ORDER BY event_date"""

KPI_DAILY_PROFILE_SQL = f"""
WITH {SILVER_KPI_CTE}
SELECT technology, event_date, count(*)::BIGINT AS readings,
  {_rounded_mean('handover_success_rate', 4)} AS avg_handover,
  {_rounded_mean('call_setup_success_rate', 4)} AS avg_cssr
FROM silver_kpi GROUP BY technology, event_date ORDER BY technology NULLS FIRST, event_date NULLS FIRST"""

KPI_RECORDS_BY_TECHNOLOGY_SQL = "SELECT technology, count(*)::BIGINT AS records FROM kpi_readings GROUP BY technology"

TRAPS_BY_SEVERITY_SQL = """
SELECT severity, count(*)::BIGINT AS trap_count FROM snmp_traps GROUP BY severity
ORDER BY trap_count DESC, severity ASC NULLS FIRST"""


def _baseline(as_of: str) -> str:
    return f"""
baseline AS (
  SELECT cell_tower_id, count(*)::BIGINT AS baseline_days,
    {_mean('null_rate_duration')} AS mean_null_rate, stddev_samp(null_rate_duration) AS stddev_null_rate,
    {_mean('total_calls')} AS mean_total_calls, stddev_samp(total_calls) AS stddev_total_calls,
    {_rounded_mean('null_rate_duration', 4)} AS mean_out
  FROM health WHERE event_date < DATE '{as_of}' GROUP BY cell_tower_id HAVING count(*) >= 3)"""


CELL_NULL_RATE_BASELINE_SQL = f"""
WITH {HEALTH_CTE}, {_baseline('2025-03-30')}
SELECT cell_tower_id, baseline_days, mean_null_rate, stddev_null_rate, mean_total_calls, stddev_total_calls
FROM baseline"""

NULL_RATE_ANOMALIES_SQL = f"""
WITH {HEALTH_CTE}, {_baseline('2025-03-30')},
latest AS (SELECT * FROM health WHERE event_date = (SELECT max(event_date) FROM health)),
scored AS (
  SELECT l.*, b.mean_out, b.stddev_null_rate,
    (l.null_rate_duration - b.mean_null_rate) / NULLIF(b.stddev_null_rate, 0) AS z
  FROM latest l JOIN baseline b USING (cell_tower_id))
SELECT event_date, cell_tower_id, null_rate_duration AS observed_null_rate,
  mean_out AS baseline_mean, {_r('stddev_null_rate', 4)} AS baseline_stddev, {_r('z', 2)} AS z_score,
  CASE WHEN abs(z) >= 5 THEN 'P1' WHEN abs(z) >= 3 THEN 'P2' ELSE 'P3' END AS severity,
  total_calls, drop_rate_pct
FROM scored WHERE z IS NOT NULL AND abs(z) >= 2
ORDER BY z_score DESC, cell_tower_id"""

P1_CELL_COUNT_SQL = f"""
WITH {HEALTH_CTE}, {_baseline('2025-03-30')},
latest AS (SELECT * FROM health WHERE event_date = (SELECT max(event_date) FROM health))
SELECT count_if(abs((l.null_rate_duration - b.mean_null_rate) / NULLIF(b.stddev_null_rate, 0)) >= 5)::BIGINT
  AS p1_count
FROM latest l JOIN baseline b USING (cell_tower_id)"""

CELL_CALL_SETUP_BASELINE_SQL = f"""
WITH {KPI_GOLD_CTE}
SELECT cell_id, technology, count(*)::BIGINT AS baseline_days,
  {_mean('avg_call_setup_success_rate')} AS mean_cssr, stddev_samp(avg_call_setup_success_rate) AS stddev_cssr
FROM kpi_gold WHERE event_date IS NOT NULL AND event_date < DATE '2025-03-30'
GROUP BY cell_id, technology HAVING count(*) >= 3"""

CALL_SETUP_ANOMALIES_SQL = f"""
WITH {KPI_GOLD_CTE},
baseline AS (
  SELECT cell_id, technology, {_mean('avg_call_setup_success_rate')} AS mean_cssr,
    stddev_samp(avg_call_setup_success_rate) AS stddev_cssr,
    {_rounded_mean('avg_call_setup_success_rate', 4)} AS mean_out
  FROM kpi_gold WHERE event_date IS NOT NULL AND event_date < DATE '2025-03-30'
  GROUP BY cell_id, technology HAVING count(*) >= 3),
latest AS (SELECT * FROM kpi_gold WHERE event_date = (SELECT max(event_date) FROM kpi_gold)),
scored AS (
  SELECT l.*, b.mean_out, (l.avg_call_setup_success_rate - b.mean_cssr) / NULLIF(b.stddev_cssr, 0) AS z
  FROM latest l JOIN baseline b USING (cell_id, technology))
SELECT event_date, cell_id, technology, avg_call_setup_success_rate AS observed_cssr,
  mean_out AS baseline_mean, {_r('z', 2)} AS z_score,
  CASE WHEN z <= -5 THEN 'P1' WHEN z <= -3 THEN 'P2' ELSE 'P3' END AS severity,
  avg_dl_throughput_mbps, peak_connected_users
FROM scored WHERE z IS NOT NULL AND z <= -2
ORDER BY z_score, cell_id, technology"""

ANOMALY_FEED_SQL = f"""
WITH {HEALTH_CTE},
stats AS (SELECT cell_tower_id, {_mean('null_rate_duration')} AS mu, stddev_samp(null_rate_duration) AS sigma
          FROM health GROUP BY cell_tower_id),
scored AS (SELECT h.*, (h.null_rate_duration - s.mu) / NULLIF(s.sigma, 0) AS z
           FROM health h JOIN stats s USING (cell_tower_id))
SELECT event_date, cell_tower_id, {_r('null_rate_duration * 100', 2)} AS null_rate_pct,
  {_r('z', 2)} AS z_score, total_calls, CASE WHEN z >= 5 THEN 'P1' ELSE 'P2' END AS severity
FROM scored WHERE z >= 3
ORDER BY z_score DESC, event_date DESC, cell_tower_id LIMIT 50"""

_WINDOW = "event_date >= DATE '2025-04-05' - INTERVAL 30 DAY"

CELL_HEALTH_TREND_SQL = f"""
WITH {HEALTH_CTE}
SELECT event_date, cell_tower_id, {_r('null_rate_duration * 100', 2)} AS null_rate_pct,
  {_r('drop_rate_pct * 100', 2)} AS drop_rate_pct, total_calls
FROM health WHERE {_WINDOW}
ORDER BY event_date DESC, null_rate_pct DESC, cell_tower_id"""

WORST_CELLS_SQL = f"""
WITH {HEALTH_CTE}
SELECT cell_tower_id, {_rounded_mean('null_rate_duration', 2, 100)} AS avg_null_rate_pct,
  {_rounded_mean('drop_rate_pct', 2, 100)} AS avg_drop_rate_pct, sum(total_calls)::BIGINT AS total_calls_30d
FROM health WHERE {_WINDOW} GROUP BY cell_tower_id
ORDER BY avg_null_rate_pct DESC, cell_tower_id LIMIT 10"""

TOP_CELLS_NULL_RATE_SQL = f"""
WITH {HEALTH_CTE}
SELECT cell_tower_id, {_rounded_mean('null_rate_duration', 2, 100)} AS avg_null_rate_pct,
  sum(total_calls)::BIGINT AS total_calls_30d
FROM health WHERE {_WINDOW} GROUP BY cell_tower_id
ORDER BY avg_null_rate_pct DESC, cell_tower_id LIMIT 10"""

NETWORK_HEALTH_TREND_SQL = f"""
WITH {HEALTH_CTE}
SELECT event_date, {_rounded_mean('null_rate_duration', 2, 100)} AS null_rate_pct,
  {_rounded_mean('drop_rate_pct', 2, 100)} AS drop_rate_pct, sum(total_calls)::BIGINT AS total_calls
FROM health WHERE {_WINDOW} GROUP BY event_date ORDER BY event_date"""

_KPI_MEANS = f"""
  {_rounded_mean('avg_dl_throughput_mbps', 2)} AS dl_mbps,
  {_rounded_mean('avg_ul_throughput_mbps', 2)} AS ul_mbps,
  {_rounded_mean('avg_handover_success_rate', 2, 100)} AS handover_pct,
  {_rounded_mean('avg_call_setup_success_rate', 2, 100)} AS call_setup_pct"""

KPI_TREND_BY_TECHNOLOGY_SQL = f"""
WITH {KPI_GOLD_CTE}
SELECT event_date, technology, {_KPI_MEANS}
FROM kpi_gold WHERE {_WINDOW} GROUP BY event_date, technology ORDER BY event_date DESC, technology"""

KPI_TREND_SQL = f"""
WITH {KPI_GOLD_CTE}
SELECT event_date, {_KPI_MEANS}
FROM kpi_gold WHERE {_WINDOW} GROUP BY event_date ORDER BY event_date"""

HIGHEST_NULL_RATE_DAYS_SQL = f"""
WITH {HEALTH_CTE}
SELECT event_date, cell_tower_id, total_calls, null_rate_duration, drop_rate_pct, avg_duration_sec
FROM health ORDER BY null_rate_duration DESC, event_date, cell_tower_id LIMIT 10"""

LOWEST_CALL_SETUP_DAYS_SQL = f"""
WITH {KPI_GOLD_CTE}
SELECT event_date, cell_id, technology, avg_call_setup_success_rate, min_call_setup_success_rate,
  avg_dl_throughput_mbps
FROM kpi_gold
ORDER BY avg_call_setup_success_rate NULLS FIRST, event_date NULLS FIRST, cell_id, technology LIMIT 10"""

CUSTOMER_EXPERIENCE_REPORT_SQL = f"""
WITH ce AS ({CUSTOMER_EXPERIENCE_SQL})
SELECT event_date, active_subscribers, total_calls, avg_call_duration_sec, network_drop_rate_pct
FROM ce ORDER BY event_date"""

LAYER_ROW_COUNTS_SQL = f"""
WITH {HEALTH_CTE}
SELECT 'bronze' AS stage, count(*)::BIGINT AS rows FROM cdr_records
UNION ALL SELECT 'passed', count(*)::BIGINT FROM gated_cdr
UNION ALL SELECT 'quarantined', count(*)::BIGINT FROM (SELECT DISTINCT * FROM cdr_records WHERE NOT ({CDR_GATE}))
UNION ALL SELECT 'silver', count(*)::BIGINT FROM silver_cdr
UNION ALL SELECT 'gold', count(*)::BIGINT FROM health"""

SILVER_INVARIANT_CHECKS_SQL = f"""
WITH {SILVER_CDR_CTE}
SELECT 'silver_not_larger_than_bronze' AS check_name,
  greatest((SELECT count(*) FROM silver_cdr) - (SELECT count(*) FROM cdr_records), 0)::BIGINT AS failing_rows
UNION ALL SELECT 'caller_hash_is_64_hex',
  count_if(caller_msisdn_hashed IS NULL OR NOT regexp_matches(caller_msisdn_hashed, '^[0-9a-f]{{64}}$'))::BIGINT
  FROM silver_cdr
UNION ALL SELECT 'callee_hash_is_64_hex_or_null',
  count_if(callee_msisdn_hashed IS NOT NULL AND NOT regexp_matches(callee_msisdn_hashed, '^[0-9a-f]{{64}}$'))::BIGINT
  FROM silver_cdr"""

PARSE_TRANSCRIPTS_SQL = """
SELECT path, decode(content, 'replace') AS raw_text, regexp_extract(path, '([^/]+)$', 1) AS file_name,
  TRY_CAST(NULLIF(regexp_extract(path, 'transcripts/(\\d{4}-\\d{2}-\\d{2})/', 1), '') AS DATE) AS file_date,
  regexp_extract(regexp_extract(path, '([^/]+)$', 1), '(CALL-\\d+)', 1) AS call_id,
  length AS file_size_bytes
FROM call_transcripts"""

ALERT_DECISION_SQL = f"""
WITH p1 AS ({P1_CELL_COUNT_SQL})
SELECT p1_count, p1_count > 0 AS fires,
  CASE WHEN p1_count > 0 THEN '[TELECOM P1] CDR Null Rate Anomaly Detected' END AS subject
FROM p1"""

DASHBOARD_REFRESH_SQL = f"""
SELECT 'network_health_trend' AS dataset, count(*)::BIGINT AS rows FROM ({NETWORK_HEALTH_TREND_SQL})
UNION ALL SELECT 'top_cells_null_rate', count(*)::BIGINT FROM ({TOP_CELLS_NULL_RATE_SQL})
UNION ALL SELECT 'anomaly_feed', count(*)::BIGINT FROM ({ANOMALY_FEED_SQL})
UNION ALL SELECT 'kpi_trend', count(*)::BIGINT FROM ({KPI_TREND_SQL})"""

# Anomaly requests: a body is valid JSON when, trimmed, it parses as an object.
REQUESTS_CTE = """
req AS (
  SELECT request_id, trim(body, ' \t\n\r') AS b FROM anomaly_requests),
parsed AS (
  SELECT request_id, b,
    coalesce(json_valid(b) AND json_type(b) = 'OBJECT', false) AS ok
  FROM req),
checked AS (
  SELECT request_id, b, ok,
    CASE WHEN ok THEN list_filter(['cell_id', 'metric', 'value', 'date'],
                                  lambda k: NOT list_contains(json_keys(b), k)) END AS missing_keys
  FROM parsed),
validated AS (
  SELECT request_id,
    ok AND len(missing_keys) = 0 AS valid,
    CASE WHEN NOT ok THEN 'Request body must be valid JSON'
         WHEN len(missing_keys) > 0 THEN 'Missing required fields: [' ||
              array_to_string(list_transform(missing_keys, lambda k: chr(39) || k || chr(39)), ', ') || ']' END AS error,
    missing_keys,
    CASE WHEN ok THEN json_extract_string(b, '$.cell_id') END AS cell_id,
    CASE WHEN ok THEN json_extract_string(b, '$.metric') END AS metric,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(b, '$.value') AS DOUBLE) END AS value,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(b, '$.z_score') AS DOUBLE) END AS z_score,
    CASE WHEN ok THEN json_extract_string(b, '$.date') END AS date,
    CASE WHEN ok THEN (CASE WHEN list_contains(json_keys(b), 'severity')
                            THEN json_extract_string(b, '$.severity') ELSE 'P1' END) END AS severity
  FROM checked),
valid_requests AS (SELECT * FROM validated WHERE valid)"""

VALIDATE_ANOMALY_REQUESTS_SQL = f"WITH {REQUESTS_CTE} SELECT * FROM validated"

ANOMALY_CONTEXT_SQL = f"""
WITH {HEALTH_CTE}, {REQUESTS_CTE}
SELECT r.request_id, r.cell_id, r.date, h.total_calls, h.congestion_drops, h.drop_rate_pct,
  h.avg_duration_sec, h.null_rate_duration, h.roaming_calls, h.avg_data_volume_mb,
  CASE WHEN h.cell_tower_id IS NULL
       THEN 'No data found for ' || coalesce(r.cell_id, 'None') || ' on ' || coalesce(r.date, 'None') END AS error
FROM valid_requests r LEFT JOIN health h
  ON h.cell_tower_id = r.cell_id
 AND regexp_matches(r.date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND h.event_date = TRY_CAST(r.date AS DATE)"""

CDR_CELL_TREND_SQL = f"""
WITH {HEALTH_CTE}, {REQUESTS_CTE},
cells AS (SELECT DISTINCT cell_id FROM valid_requests WHERE cell_id IS NOT NULL),
ranked AS (
  SELECT h.cell_tower_id AS cell_id,
    CAST(row_number() OVER (PARTITION BY h.cell_tower_id ORDER BY h.event_date DESC NULLS LAST) AS INTEGER) AS rank,
    h.event_date, h.total_calls, h.drop_rate_pct, h.null_rate_duration, h.avg_duration_sec
  FROM health h JOIN cells c ON h.cell_tower_id = c.cell_id)
SELECT * FROM ranked WHERE rank <= 5"""

KPI_CELL_TREND_SQL = f"""
WITH {KPI_GOLD_CTE}, {REQUESTS_CTE},
cells AS (SELECT DISTINCT cell_id FROM valid_requests WHERE cell_id IS NOT NULL),
ranked AS (
  SELECT g.cell_id,
    CAST(row_number() OVER (PARTITION BY g.cell_id
                            ORDER BY g.event_date DESC NULLS LAST, g.technology ASC NULLS LAST) AS INTEGER) AS rank,
    g.event_date, g.technology, g.avg_call_setup_success_rate, g.avg_handover_success_rate,
    g.avg_dl_throughput_mbps
  FROM kpi_gold g JOIN cells c ON g.cell_id = c.cell_id)
SELECT * FROM ranked WHERE rank <= 5"""

TRANSCRIPT_PREVIEW_SQL = f"""
WITH t AS ({PARSE_TRANSCRIPTS_SQL})
SELECT call_id, file_date, file_size_bytes, substring(raw_text, 1, 200) AS text_preview
FROM t ORDER BY file_date NULLS FIRST, call_id, path LIMIT 5"""

# Oracle SQL per registered query name.
_TRAPS_CTE = r"""
traps AS (
  SELECT DISTINCT trap_id, device_id, event_time, trap_type,
    TRY_CAST(CASE WHEN regexp_full_match(left(event_time, 19), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') THEN left(event_time, 19) END AS TIMESTAMP) AS seen_at
  FROM snmp_traps WHERE device_id IS NOT NULL)"""

TRAP_STORM_DEVICES_SQL = f"""
WITH {_TRAPS_CTE}
SELECT device_id, timezone('UTC', date_trunc('hour', seen_at)) AS hour_start, count(*) AS trap_count,
  count(*) FILTER (trap_type = 'LINK_DOWN') AS link_down_traps, count(*) FILTER (trap_type = 'LINK_UP') AS link_up_traps
FROM traps WHERE seen_at IS NOT NULL GROUP BY ALL HAVING count(*) > 20"""

# Each opening trap looks for the next link-up by itself, and each outage compares all calls of its cell.
LINK_OUTAGE_IMPACT_SQL = f"""
WITH {SILVER_CDR_CTE}, {_TRAPS_CTE},
links AS (SELECT *, lag(trap_type) OVER (PARTITION BY device_id ORDER BY event_time, trap_id) AS before,
    row_number() OVER (PARTITION BY device_id ORDER BY event_time, trap_id) AS place
  FROM traps WHERE seen_at IS NOT NULL AND trap_type IN ('LINK_DOWN', 'LINK_UP')),
opened AS (
  SELECT d.*, (SELECT min(u.place) FROM links u WHERE u.device_id = d.device_id AND u.trap_type = 'LINK_UP' AND u.place > d.place) AS closing
  FROM links d WHERE trap_type = 'LINK_DOWN' AND before IS DISTINCT FROM 'LINK_DOWN'),
outages AS (
  SELECT o.trap_id, o.device_id, (SELECT max(cell_id) FROM snmp_traps s WHERE s.device_id = o.device_id) AS cell_id,
    timezone('UTC', o.seen_at) AS started_at, timezone('UTC', u.seen_at) AS ended_at,
    (SELECT count(*) FROM links d WHERE d.device_id = o.device_id AND d.place >= o.place AND d.trap_type = 'LINK_DOWN'
      AND (o.closing IS NULL OR d.place < o.closing)) AS down_traps
  FROM opened o LEFT JOIN links u ON u.device_id = o.device_id AND u.place = o.closing)
SELECT o.*, CASE WHEN cell_id IS NOT NULL THEN count(c.cdr_id) END AS calls,
  CASE WHEN cell_id IS NOT NULL THEN count(c.cdr_id) FILTER (c.duration_sec IS NULL) END AS missing_durations,
  CASE WHEN cell_id IS NOT NULL THEN count(c.cdr_id) FILTER (c.disconnect_reason = 'CONGESTION') END AS congestion_drops
FROM outages o LEFT JOIN silver_cdr c ON c.cell_tower_id = o.cell_id AND c.start_timestamp >= o.started_at
  AND (o.ended_at IS NULL OR c.start_timestamp < o.ended_at)
GROUP BY trap_id, device_id, cell_id, started_at, ended_at, down_traps"""

# Every day is compared with all days before it.
NULL_RATE_BACKTEST_SQL = f"""
WITH {HEALTH_CTE},
baseline AS (
  SELECT d.event_date, d.cell_tower_id, any_value(d.null_rate_duration) AS observed, avg(b.null_rate_duration) AS mean,
    CASE WHEN min(b.null_rate_duration) < max(b.null_rate_duration) THEN stddev_samp(b.null_rate_duration) END AS deviation
  FROM health d JOIN health b ON b.cell_tower_id = d.cell_tower_id AND b.event_date < d.event_date
  GROUP BY ALL HAVING count(*) >= 3),
notes AS (
  SELECT TRY_CAST(regexp_extract(path, 'noc_notes/(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) AS DATE) AS day,
    regexp_extract(decode(content, 'replace'), 'DEVICES:\\s*(.+)', 1) AS devices FROM noc_notes),
noted AS (SELECT DISTINCT day, trim(unnest(string_split(devices, ',')), E' \t\r\n') AS cell FROM notes),
rows AS (
  SELECT h.event_date, (observed - mean) / deviation AS z, n.cell
  FROM health h LEFT JOIN baseline USING (event_date, cell_tower_id) LEFT JOIN noted n ON n.day = h.event_date AND n.cell = h.cell_tower_id)
SELECT event_date, count(z) AS scored_cells, count(*) FILTER (abs(z) >= 5) AS p1_cells,
  count(*) FILTER (abs(z) >= 3 AND abs(z) < 5) AS p2_cells, count(*) FILTER (abs(z) >= 2 AND abs(z) < 3) AS p3_cells,
  count(cell) AS noted_cells, count(cell) FILTER (abs(z) >= 2) AS flagged_noted_cells
FROM rows GROUP BY event_date"""

LATEST_CUSTOMERS_SQL = """
SELECT DISTINCT * EXCLUDE (landing_file) FROM subscribers s
WHERE updated_at = (SELECT max(updated_at) FROM subscribers n WHERE n.subscriber_id = s.subscriber_id)"""

SEGMENT_EXPERIENCE_SQL = f"""
WITH {SILVER_CDR_CTE.replace("EXCLUDE (caller_msisdn, callee_msisdn)", "EXCLUDE (callee_msisdn)")},
newest AS ({LATEST_CUSTOMERS_SQL}),
owners AS (SELECT trim(msisdn) AS number, arg_max(struct_pack(segment, home_region), struct_pack(updated_at, subscriber_id)) AS owner
  FROM newest WHERE msisdn IS NOT NULL GROUP BY ALL)
SELECT event_date, owner.segment AS segment, owner.home_region AS home_region,
  count(DISTINCT caller_msisdn_hashed) AS active_subscribers, count(*) AS total_calls,
  {_rounded_mean('duration_sec', 1)} AS avg_call_duration_sec,
  {_r("sum(CAST(disconnect_reason = 'CONGESTION' AS INT)) * 100.0 / count(*)", 2)} AS network_drop_rate_pct,
  sum(CAST(roaming_flag AS INT))::BIGINT AS roaming_calls, {_rounded_mean('data_volume_mb', 3)} AS avg_data_volume_mb,
  sum(CAST(call_type = 'VOICE' AS INT))::BIGINT AS voice_calls, sum(CAST(call_type = 'DATA' AS INT))::BIGINT AS data_sessions,
  sum(CAST(call_type = 'SMS' AS INT))::BIGINT AS sms_count
FROM silver_cdr LEFT JOIN owners ON trim(caller_msisdn) = number GROUP BY ALL"""

AUDIT_INCIDENT_FINDINGS_SQL = f"""
WITH {HEALTH_CTE}, {KPI_GOLD_CTE},
found AS (
  SELECT *, EXISTS (SELECT 1 FROM health h WHERE cell_tower_id = cell_id AND CAST(h.event_date AS VARCHAR) = f.event_date) AS has_context,
    EXISTS (SELECT 1 FROM health WHERE cell_tower_id = cell_id) OR EXISTS (SELECT 1 FROM kpi_gold k WHERE k.cell_id = f.cell_id) AS has_trend,
    EXISTS (SELECT 1 FROM noc_notes WHERE path LIKE '%.txt' AND contains(lower(decode(content, 'replace')), lower(f.cell_id))) AS has_notes
  FROM incident_findings f),
counted AS (SELECT *, has_context::INT + has_trend::INT + has_notes::INT AS evidence_tools,
    coalesce(NOT isnan(confidence) AND confidence BETWEEN 0 AND 1, false) AS known FROM found),
audited AS (
  SELECT *, list_filter([
    CASE WHEN severity NOT IN ('P1', 'P2', 'P3') THEN 'severity' END, CASE WHEN NOT known THEN 'confidence' END,
    CASE WHEN coalesce(len(recommended_actions), 0) NOT BETWEEN 3 AND 5 THEN 'actions' END,
    CASE WHEN evidence_tools < 2 THEN 'evidence' END,
    CASE WHEN known AND confidence >= 0.9 AND NOT (has_trend AND has_notes) THEN 'unsupported_confidence' END], lambda r: r IS NOT NULL) AS violations
  FROM counted)
SELECT finding_id, has_context, has_trend, has_notes, evidence_tools, violations, len(violations) = 0 AS accepted FROM audited"""

CELL_REPORTING_GAPS_SQL = f"""
WITH {SILVER_CDR_CTE}, parts AS ({KPI_TIME_PARTS_SQL}),
reported AS (SELECT DISTINCT cell_id, event_date + to_hours(hour // 3 * 3) AS slot FROM parts WHERE cell_id IS NOT NULL AND event_date IS NOT NULL),
watched AS (SELECT cell_id, unnest(generate_series(min(slot), (SELECT max(slot) FROM reported), INTERVAL 3 HOUR)) AS slot FROM reported GROUP BY cell_id),
missing AS (SELECT *, slot - to_hours(3 * row_number() OVER (PARTITION BY cell_id ORDER BY slot)) AS run FROM watched ANTI JOIN reported USING (cell_id, slot)),
gaps AS (SELECT cell_id, min(slot) AS a, max(slot) + INTERVAL 3 HOUR AS b, count(*) AS missing_intervals FROM missing GROUP BY cell_id, run)
SELECT cell_id, timezone('UTC', a) AS gap_start, timezone('UTC', b) AS gap_end, missing_intervals,
  (SELECT count(*) FROM silver_cdr WHERE cell_tower_id = cell_id AND timezone('UTC', start_timestamp) >= a AND timezone('UTC', start_timestamp) < b) AS calls,
  b > (SELECT max(slot) FROM reported) AS still_silent FROM gaps"""

SILVER_CUSTOMERS_SQL = """
WITH versions AS (SELECT DISTINCT subscriber_id, updated_at, struct_pack(plan_code, segment, home_region, status) AS s FROM subscribers),
starts AS (SELECT * FROM versions v WHERE (
  SELECT arg_max(b.s, b.updated_at) FROM versions b WHERE b.subscriber_id = v.subscriber_id AND b.updated_at < v.updated_at) IS DISTINCT FROM s)
SELECT o.subscriber_id, any_value(o.s.plan_code) AS plan_code, any_value(o.s.segment) AS segment, any_value(o.s.home_region) AS home_region,
  any_value(o.s.status) AS status, o.updated_at AS valid_from, min(n.updated_at) AS valid_to, count(n.updated_at) = 0 AS is_current
FROM starts o LEFT JOIN starts n ON n.subscriber_id = o.subscriber_id AND n.updated_at > o.updated_at GROUP BY o.subscriber_id, o.updated_at"""

TRIAGE_BACKLOG_SQL = f"""
WITH {REQUESTS_CTE},
posted AS (SELECT cell_id, metric, date, count(*) AS requests, min(received_at) AS first_received,
    first(severity ORDER BY received_at, request_id) AS severity
  FROM valid_requests JOIN anomaly_requests USING (request_id) GROUP BY ALL)
SELECT p.*, finding_id, floor((epoch_us(detected_at) - epoch_us(first_received)) / 1000000)::BIGINT AS seconds_to_report
FROM posted p LEFT JOIN incident_findings f ON f.cell_id = p.cell_id AND event_date = date AND date != '' AND detected_at >= first_received
QUALIFY row_number() OVER (PARTITION BY p.cell_id, metric, date ORDER BY detected_at, finding_id) = 1"""

ANOMALY_NEIGHBOURHOOD_SQL = f"""
WITH {HEALTH_CTE}, anomalies AS ({NULL_RATE_ANOMALIES_SQL}),
steps AS (SELECT cell_tower_id AS b, lag(cell_tower_id) OVER (PARTITION BY caller_msisdn_hashed ORDER BY start_timestamp, cdr_id) AS a FROM silver_cdr),
weights AS (SELECT cell, other, count(*) AS moves FROM (SELECT a AS cell, b AS other FROM steps UNION ALL SELECT b, a FROM steps)
  WHERE cell != other GROUP BY ALL)
SELECT n.event_date, n.cell_tower_id, observed_null_rate, severity, count(h.cell_tower_id) AS neighbours,
  coalesce(sum(moves) FILTER (h.cell_tower_id IS NOT NULL), 0)::BIGINT AS moves,
  sum(CAST(h.null_rate_duration AS DECIMAL(10, 4)) * moves)::DOUBLE / sum(moves) FILTER (h.cell_tower_id IS NOT NULL) AS neighbour_null_rate,
  count(h.cell_tower_id) FILTER (h.cell_tower_id IN (SELECT cell_tower_id FROM anomalies)) AS flagged_neighbours
FROM anomalies n LEFT JOIN weights ON cell = n.cell_tower_id LEFT JOIN health h ON h.cell_tower_id = other AND h.event_date = n.event_date GROUP BY ALL"""

ORACLE_SQL = {
    "cell_reporting_gaps": CELL_REPORTING_GAPS_SQL,
    "silver_customers_refresh": SILVER_CUSTOMERS_SQL,
    "triage_backlog": TRIAGE_BACKLOG_SQL,
    "anomaly_neighbourhood": ANOMALY_NEIGHBOURHOOD_SQL,
    "trap_storm_devices": TRAP_STORM_DEVICES_SQL,
    "link_outage_impact": LINK_OUTAGE_IMPACT_SQL,
    "null_rate_backtest": NULL_RATE_BACKTEST_SQL,
    "bronze_customers_latest": LATEST_CUSTOMERS_SQL,
    "gold_segment_experience_refresh": SEGMENT_EXPERIENCE_SQL,
    "audit_incident_findings": AUDIT_INCIDENT_FINDINGS_SQL,
    "cdr_quality_gate": CDR_QUALITY_GATE_SQL,
    "kpi_quality_gate": KPI_QUALITY_GATE_SQL,
    "dedup_cdr_by_key": DEDUP_CDR_SQL,
    "dedup_kpi_by_key": DEDUP_KPI_SQL,
    "pseudonymise_msisdn": PSEUDONYMS_SQL,
    "normalise_cdr_types": TYPED_CDR_SQL,
    "round_kpi_values": ROUNDED_KPI_SQL,
    "gold_network_health_refresh": DAILY_NETWORK_HEALTH_SQL,
    "gold_kpi_performance_refresh": KPI_DAILY_PERFORMANCE_SQL,
    "gold_customer_experience_refresh": CUSTOMER_EXPERIENCE_SQL,
    "cluster_gold_by_cell": DAILY_NETWORK_HEALTH_SQL,
    "silver_cdr_refresh": SILVER_CDR_SQL,
    "silver_kpi_refresh": SILVER_KPI_SQL,
    "cdr_daily_profile": CDR_DAILY_PROFILE_SQL,
    "kpi_daily_profile": KPI_DAILY_PROFILE_SQL,
    "kpi_records_by_technology": KPI_RECORDS_BY_TECHNOLOGY_SQL,
    "traps_by_severity": TRAPS_BY_SEVERITY_SQL,
    "cell_null_rate_baseline": CELL_NULL_RATE_BASELINE_SQL,
    "null_rate_anomalies": NULL_RATE_ANOMALIES_SQL,
    "p1_cell_count": P1_CELL_COUNT_SQL,
    "cell_call_setup_baseline": CELL_CALL_SETUP_BASELINE_SQL,
    "call_setup_anomalies": CALL_SETUP_ANOMALIES_SQL,
    "anomaly_feed": ANOMALY_FEED_SQL,
    "cell_health_trend": CELL_HEALTH_TREND_SQL,
    "worst_cells": WORST_CELLS_SQL,
    "top_cells_null_rate": TOP_CELLS_NULL_RATE_SQL,
    "network_health_trend": NETWORK_HEALTH_TREND_SQL,
    "kpi_trend_by_technology": KPI_TREND_BY_TECHNOLOGY_SQL,
    "kpi_trend": KPI_TREND_SQL,
    "highest_null_rate_days": HIGHEST_NULL_RATE_DAYS_SQL,
    "lowest_call_setup_days": LOWEST_CALL_SETUP_DAYS_SQL,
    "customer_experience_report": CUSTOMER_EXPERIENCE_REPORT_SQL,
    "layer_row_counts": LAYER_ROW_COUNTS_SQL,
    "silver_invariant_checks": SILVER_INVARIANT_CHECKS_SQL,
    "derive_time_parts": KPI_TIME_PARTS_SQL,
    "alert_decision": ALERT_DECISION_SQL,
    "dashboard_refresh": DASHBOARD_REFRESH_SQL,
    "validate_anomaly_requests": VALIDATE_ANOMALY_REQUESTS_SQL,
    "anomaly_context": ANOMALY_CONTEXT_SQL,
    "cdr_cell_trend": CDR_CELL_TREND_SQL,
    "kpi_cell_trend": KPI_CELL_TREND_SQL,
    "parse_transcripts": PARSE_TRANSCRIPTS_SQL,
    "transcript_preview": TRANSCRIPT_PREVIEW_SQL,
}
