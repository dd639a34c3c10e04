"""Structured Streaming jobs: ingest, archive, live metrics, trending posts."""
