"""Structured Streaming versions of the live tallies."""
