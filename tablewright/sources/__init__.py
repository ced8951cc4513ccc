"""Readers: Parquet tables by name, CSV files in several dialects, numbered text lines."""
