"""Structured Streaming ingest of landed snapshots."""
