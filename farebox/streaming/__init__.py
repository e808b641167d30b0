"""Structured Streaming ingest of arriving export files."""
