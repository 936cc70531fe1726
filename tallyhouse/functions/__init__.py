"""Column expressions for strict casts, string parsing, date arithmetic and JSON."""
