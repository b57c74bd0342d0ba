"""Readers and writers: Parquet tables, CSV exports and text lines."""
