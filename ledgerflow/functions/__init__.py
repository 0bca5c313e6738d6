"""Column expressions for string parsing, identifiers, dates and names."""
