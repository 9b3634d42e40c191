"""Structured Streaming versions of the loads, for files that keep arriving."""
