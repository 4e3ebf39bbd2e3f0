"""Whole jobs: analytics, validation, loads, replays and key changes."""
