"""Structured Streaming jobs that ingest new files from a landing directory."""
