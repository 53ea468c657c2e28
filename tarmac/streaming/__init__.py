"""Structured Streaming ingest of monthly release files."""
