"""Structured Streaming jobs: incremental document loads and continuous staging."""
