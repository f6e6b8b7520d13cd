"""Structured Streaming versions of the claim roll-ups."""
