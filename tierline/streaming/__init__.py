"""Structured Streaming jobs that incrementally update results from the source feeds."""
