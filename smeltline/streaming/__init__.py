"""Structured Streaming utilities for writing to tables with exactly-once semantics."""
