"""Structured Streaming jobs for files that keep landing."""
