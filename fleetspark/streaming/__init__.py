"""Structured Streaming jobs: message landing, alerts, running counts, merges, ingest."""
