"""Column expressions: casts, text, time, record renderings and hashing."""
