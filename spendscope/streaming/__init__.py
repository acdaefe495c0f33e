"""Structured Streaming jobs over log events delivered as JSON messages."""
