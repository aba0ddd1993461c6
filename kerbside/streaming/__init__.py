"""Structured Streaming jobs. Each stores all its state in one folder and can be restarted from it."""
