"""Structured Streaming jobs over the listening log."""
