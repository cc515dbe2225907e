"""Structured Streaming jobs. Each accepts any streaming DataFrame and provides exactly-once semantics."""
