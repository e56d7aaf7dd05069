"""Each job agrees with its independent DuckDB statement over the raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from cellpulse.plans import jobs, expected_sql
from tests.conftest import assert_same_rows

TABLES = ("cdr_records", "kpi_readings", "snmp_traps", "subscribers", "noc_notes", "call_transcripts",
          "anomaly_requests", "incident_findings")


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(expected_sql.ORACLE_SQL))
def test_job_matches_expected_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    sql = expected_sql.ORACLE_SQL[name]
    df = getattr(jobs, name)(spark, folder)
    con = _duck(folder)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    actual = df.select(*cols).collect()
    ordered = "ORDER BY" in sql.split(")")[-1] and name not in ("cluster_gold_by_cell",)
    assert_same_rows(actual, expected, ordered=ordered)
    if name not in ("anomaly_feed", "call_setup_anomalies", "null_rate_anomalies") and folder_name == "sf0.01":
        assert len(expected) > 0
