"""Structured Streaming jobs. Each query has its own checkpoint; results are read back from sinks."""
