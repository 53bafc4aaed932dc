"""Structured Streaming versions of the landing and report jobs."""
