"""Structured Streaming versions of the jobs: results kept current as lines arrive."""
