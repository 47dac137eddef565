"""Queries on the student assessment log: risk levels, explanations and cohort reports."""
