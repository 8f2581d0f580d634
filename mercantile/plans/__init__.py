"""Warehouse layers, reports, quality checks, incremental loads and the runnable jobs."""
