"""Structured Streaming jobs: file ingestion and fraud alerts as files land."""
