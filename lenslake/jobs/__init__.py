"""Batch jobs that read folders or tables and write tables, indexes, models or run records."""
