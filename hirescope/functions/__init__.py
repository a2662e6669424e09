"""Column expressions (text, parsing, geography, term matching)."""
