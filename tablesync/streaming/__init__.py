"""Structured Streaming jobs that apply arriving extracts to the store."""
