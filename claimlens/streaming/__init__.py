"""Structured Streaming versions of the ingest, audit, status and totals jobs."""
