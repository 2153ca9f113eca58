"""Structured Streaming jobs over an inbox of explorer responses and run history."""
