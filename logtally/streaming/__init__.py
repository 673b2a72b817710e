"""Structured Streaming versions of the access-log and corpus jobs."""
