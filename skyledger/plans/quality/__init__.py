"""Data quality checks for faults and gaps that the source's own quality flags miss."""
