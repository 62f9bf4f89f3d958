"""Readers and writers: Parquet tables, CSV folders and plain-text lines."""
