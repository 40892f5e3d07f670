"""Structured Streaming jobs: resumable ingest of report files and a running expiry view."""
