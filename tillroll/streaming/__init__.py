"""Structured Streaming jobs: the incremental daily aggregate and event landing."""
