"""Structured Streaming jobs over topics and growing tables."""
