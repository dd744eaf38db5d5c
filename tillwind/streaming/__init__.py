"""Structured Streaming versions of ingestion, the data quality gate and the data mart."""
