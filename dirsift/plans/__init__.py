"""Runnable jobs: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder holding the source tables as ``<name>.parquet``.
Jobs that must store their result write it below the session's shared
checkpoint folder (a fresh folder per run) and return the stored table.
"""
