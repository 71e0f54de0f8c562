"""Streaming jobs over arriving touches."""
