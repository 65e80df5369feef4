"""Column expressions: dates, exact decimal arithmetic, text records."""
