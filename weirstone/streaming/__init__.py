"""Structured Streaming jobs that store state in tables, so late-arriving data never has to be dropped."""
