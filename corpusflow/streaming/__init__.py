"""Structured Streaming jobs over the received line stream."""
