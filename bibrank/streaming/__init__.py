"""Structured Streaming jobs that keep counts, the current records and the graph up to date."""
