"""Queries that fit, tune, save and explain models."""
