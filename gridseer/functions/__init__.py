"""Column expressions for dates, numbers and hashes."""
