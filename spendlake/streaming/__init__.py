"""Structured Streaming jobs that keep silver, counts and the summary current."""
