"""Structured Streaming jobs over arriving request logs."""
