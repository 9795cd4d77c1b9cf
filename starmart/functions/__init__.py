"""Column expressions: parsing, calendar arithmetic, text, distances and measures."""
