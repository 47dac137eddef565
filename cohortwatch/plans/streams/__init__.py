"""Streaming queries that process all available input and return the resulting table."""
