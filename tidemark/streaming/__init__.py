"""Structured Streaming versions of the capture and replication jobs."""
