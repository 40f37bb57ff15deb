"""Spark execution helpers for materialization, size-limited collection and parallelism."""
