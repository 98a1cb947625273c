"""Structured Streaming jobs that keep derived tables up to date and survive restarts."""
