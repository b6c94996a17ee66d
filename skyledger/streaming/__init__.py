"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes a streaming DataFrame and returns the started query. By default it processes all
available data and stops; with a trigger interval in `every`, such as "1 minute", it keeps running.
When restarted on the same warehouse, it resumes from its checkpoint.
"""
