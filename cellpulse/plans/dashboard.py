"""Dashboard datasets, each replaced whole on every refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import anomaly, reports
from cellpulse.sources.lake import Lake

DATASETS = ("network_health_trend", "top_cells_null_rate", "anomaly_feed", "kpi_trend")


def dashboard_datasets(health: DataFrame, kpi_gold: DataFrame, as_of) -> dict[str, DataFrame]:
    """The four chart datasets computed from the gold tables."""
    return {
        "network_health_trend": reports.network_health_trend(health, as_of),
        "top_cells_null_rate": reports.top_cells_null_rate(health, as_of),
        "anomaly_feed": anomaly.anomaly_feed(health),
        "kpi_trend": reports.kpi_trend(kpi_gold, as_of),
    }


def refresh_dashboard(spark: SparkSession, lake: Lake, health: DataFrame, kpi_gold: DataFrame,
                      as_of) -> DataFrame:
    """Write each dataset in full (replacing the last refresh); return (dataset, rows)."""
    parts = []
    for name, df in dashboard_datasets(health, kpi_gold, as_of).items():
        lake.overwrite(df.coalesce(1), "dashboard", name)
        stored = lake.read("dashboard", name)
        parts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
