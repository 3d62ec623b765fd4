"""Restartable Structured Streaming versions of landing, cleaning and the running reports."""
