"""Readers and writers for tables, source files, persisted case tables, exports and run metadata."""
