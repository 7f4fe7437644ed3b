"""Structured Streaming jobs over landed pages and request logs."""
