"""Structured Streaming jobs for incremental loads, mart updates and monitoring."""
