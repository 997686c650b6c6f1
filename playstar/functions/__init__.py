"""Column expressions: calendar parts, type conversions and text rules."""
