"""Structured Streaming versions of the record merge, workout summary and scoring."""
