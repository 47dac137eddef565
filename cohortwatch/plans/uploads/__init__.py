"""Queries on uploaded class lists: validation, student identification and bulk screening."""
