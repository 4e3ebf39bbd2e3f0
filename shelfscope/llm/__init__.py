"""Preparing text collections for training: quality, duplicates, leaks, tokens."""
