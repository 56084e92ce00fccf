"""Structured Streaming jobs: landing-folder ingest and the silver refresh."""
