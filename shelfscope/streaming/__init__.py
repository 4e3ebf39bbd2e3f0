"""Structured Streaming jobs: listing ingest and page extraction as data arrives."""
