"""Every named job runs over the smallest extract and returns rows with a stable schema."""

from __future__ import annotations

import inspect

import pytest

from cellpulse.plans import jobs

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if not name.startswith("_") and fn.__module__ == jobs.__name__)
# Jobs whose result may legitimately be empty on a small extract.
MAY_BE_EMPTY = {"null_rate_anomalies", "call_setup_anomalies", "anomalies_to_requests", "triage_batch",
                "anomaly_neighbourhood"}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    rows = df.collect()
    assert all(len(r) == len(df.columns) for r in rows)
    if name not in MAY_BE_EMPTY:
        assert rows, f"{name} returned no rows"
