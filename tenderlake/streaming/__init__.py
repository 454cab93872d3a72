"""Structured Streaming jobs over the delta extract."""
