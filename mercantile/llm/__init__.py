"""Operators that prepare large text corpora for training: filtering, deduplication, tagging and mixing."""
