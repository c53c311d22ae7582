"""Structured Streaming jobs: extract ingest, running reports and current flight records."""
