"""Structured Streaming versions of the order and segment aggregates."""
