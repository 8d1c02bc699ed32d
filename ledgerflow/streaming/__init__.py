"""Structured Streaming ingest of a drop zone folder."""
