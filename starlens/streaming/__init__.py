"""Structured Streaming jobs: continuous ingest with upserts, daily totals and video statistics."""
