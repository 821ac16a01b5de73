"""Structured Streaming jobs over the landed vendor feeds."""
