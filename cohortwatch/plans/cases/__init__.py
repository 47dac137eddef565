"""Queries on the watchlist, interventions and follow-ups."""
