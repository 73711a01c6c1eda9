"""Structured Streaming jobs: incremental enrichment, raw-zone ingest and a live trend."""
