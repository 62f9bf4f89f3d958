"""Structured Streaming jobs with exactly-once output tables."""
