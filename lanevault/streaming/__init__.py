"""Structured Streaming forms of the listing, copy-log and verdict jobs."""
