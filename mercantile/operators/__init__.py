"""Reusable DataFrame operators: dedup, versioning, keys, ranking, windows, quality checks, baskets."""
