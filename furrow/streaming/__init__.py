"""Structured Streaming jobs: landing to bronze, request scoring, CSV landing."""
