"""Structured Streaming jobs that incrementally update the stored tables."""
