"""Incremental ingestion of landing folders with Structured Streaming."""
