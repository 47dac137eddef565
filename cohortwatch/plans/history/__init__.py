"""Queries that load, label, summarise and split historical university student records."""
