"""Structured Streaming jobs that incrementally update tables as posts and change events arrive."""
