"""Audit reports on constraint violations and load outcomes."""
