"""Incremental landing and merge jobs on Structured Streaming."""
