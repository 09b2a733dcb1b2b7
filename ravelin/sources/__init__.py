"""Readers and writers: delimited and nested text, JSON lines, CSV and table layouts."""
