"""cellpulse: a Spark-native data lake for mobile-network operations.

The package ingests raw network feeds (call records, radio KPI readings, device
traps, subscriber files, operations notes and call transcripts), cleans and
pseudonymises them, builds daily rollups, scores cells for anomalies and
gathers triage evidence and incident reports for whole tables of anomalies.

Layout:
    functions/  column expressions (rounding, UTC dates, text extraction, hashing)
    operators/  pure DataFrame -> DataFrame steps
    sources/    raw tables, landing folders and the layered lake on Parquet
    streaming/  incremental file ingestion with Structured Streaming
    plans/      jobs composed from the operators, including the daily refresh
"""

__version__ = "0.1.0"
