"""Structured Streaming ingest and harvest jobs."""
