"""Column expressions: dates, values, text parsing and aggregate statistics."""
