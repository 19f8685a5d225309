"""Structured Streaming jobs that incrementally load data and update totals and audit results."""
