"""Structured Streaming runners and the durable per-key state they write."""
