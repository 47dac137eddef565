"""Queries that parse source CSV files and workbooks."""
