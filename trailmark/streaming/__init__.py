"""Structured Streaming jobs: topic ingestion, live aggregations, and the
incremental daily promotion from the raw zone to the final table."""
