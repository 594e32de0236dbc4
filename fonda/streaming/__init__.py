"""Structured Streaming jobs over the message topics."""
