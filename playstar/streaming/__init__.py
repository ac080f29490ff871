"""Structured Streaming jobs over arriving event rows and files."""
