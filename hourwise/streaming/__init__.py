"""Structured Streaming jobs: incremental file ingest and the bronze-to-silver fan-out."""
