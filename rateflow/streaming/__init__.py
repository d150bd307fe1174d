"""Structured Streaming versions of the ingest, cleaning, counting, upsert and scoring jobs."""
