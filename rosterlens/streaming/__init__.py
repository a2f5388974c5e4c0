"""Structured Streaming versions of the roster jobs."""
