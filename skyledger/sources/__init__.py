"""Readers and writers for Parquet inputs, CSV deliveries, databases and catalog tables."""
