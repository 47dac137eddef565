"""Queries on school pupils: analysis, screening and feature preprocessing."""
