"""Readers, schemas, parsers and the layered table store."""
