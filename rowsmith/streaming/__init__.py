"""Structured Streaming jobs over topic records and site records."""
