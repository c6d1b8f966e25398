"""Structured Streaming jobs: ingestion with upserts, scoring and online training."""
