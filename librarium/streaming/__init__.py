"""Incremental catalog maintenance with Structured Streaming."""
