"""Structured Streaming jobs for ingest and processing."""
