"""Column expressions for parsing strings as numbers, CSV fields and JSON objects."""
