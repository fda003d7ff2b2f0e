"""Incremental jobs implemented as Structured Streaming queries with exactly-once writes to the warehouse."""
