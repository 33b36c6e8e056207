"""Structured Streaming jobs that incrementally update mining results as events arrive."""
