"""Column expressions for date parts, length-limited strings and geospatial distances."""
