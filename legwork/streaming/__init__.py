"""Incremental jobs: batch upserts and Structured Streaming queries that keep
per-key results current as new rows (including late ones) arrive."""
