"""Structured Streaming jobs that consume responses and requests from file sources."""
