"""Column expressions: calendar arithmetic and per-column helpers."""
