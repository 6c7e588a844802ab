"""Structured Streaming jobs over landed news lines."""
