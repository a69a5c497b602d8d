"""Structured Streaming ingest of movements."""
