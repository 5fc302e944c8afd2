"""Structured Streaming jobs over score logs arriving as files."""
