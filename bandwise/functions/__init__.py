"""Column expressions: interval arithmetic, calendar cycles and weather terms."""
