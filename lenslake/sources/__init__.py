"""Readers and writers for image folders, catalog tables and Parquet tables that support appends or upserts."""
