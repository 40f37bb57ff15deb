"""Structured Streaming jobs that keep stored results exact despite late and duplicate records."""
