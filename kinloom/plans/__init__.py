"""Batch jobs: path-based entry points, and queries that run them against a directory of tables."""
