"""Readers and writers: tables, change feeds and topic records."""
