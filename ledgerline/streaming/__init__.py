"""Structured Streaming jobs over delivered line changes."""
