"""Restartable Structured Streaming jobs over landing folders of raw rows
and id logs."""
