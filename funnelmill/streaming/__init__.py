"""Structured Streaming jobs. All of them can be stopped and restarted without losing or duplicating rows."""
