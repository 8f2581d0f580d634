"""Structured Streaming jobs over the delta-file lines."""
