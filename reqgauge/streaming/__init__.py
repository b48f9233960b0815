"""Structured Streaming jobs that ingest files and keep metrics and alerts up to date."""
