"""Structured Streaming jobs over responses and landed records."""
