"""Structured Streaming jobs. Each uses the same code to stream from a landing directory or replay a stored table."""
