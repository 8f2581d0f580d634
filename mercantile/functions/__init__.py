"""Column-level rules: cleaning, decoding and calendar arithmetic."""
