"""Corpus preprocessing for LLM training: archives, filtering, deduplication and packing.

Nothing else in the library depends on this package. Its operators read only their specified
columns, so input tables may include extra columns with any names.
"""
