"""Structured Streaming jobs over arriving delivered CSV records."""
