"""Structured Streaming jobs: keyed ingest and state merges that survive restarts."""
