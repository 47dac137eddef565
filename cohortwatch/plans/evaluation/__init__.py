"""Queries that evaluate predictions against actual outcomes and read past training runs."""
