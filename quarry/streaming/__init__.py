"""Structured Streaming jobs over fetch logs, series lines and queue messages."""
