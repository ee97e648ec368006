"""Reusable DataFrame operators: cleaning, ranking, ordering and joins."""
