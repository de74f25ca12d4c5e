"""Structured Streaming jobs: the revision feed and continuous file ingest."""
