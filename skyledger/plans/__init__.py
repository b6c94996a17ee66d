"""Batch jobs and reports on weather data, composed from the operators."""
