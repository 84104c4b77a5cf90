"""Structured Streaming jobs that score form submissions and uploads as they arrive."""
