"""Incremental jobs over landing rows with Structured Streaming."""
