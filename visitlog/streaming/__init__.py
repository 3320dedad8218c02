"""Structured Streaming jobs over log lines as they arrive."""
