"""Structured Streaming jobs: event ingestion, request metrics and record scoring."""
