"""Structured Streaming jobs. Each start function returns its running query."""
