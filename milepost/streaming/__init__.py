"""Structured Streaming jobs with exactly-once output across restarts."""
