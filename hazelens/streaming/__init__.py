"""Structured Streaming jobs: incremental ingest and a continuously cleaned lake."""
