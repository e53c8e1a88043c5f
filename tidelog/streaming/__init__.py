"""Structured Streaming jobs that consume a change feed instead of polling the source."""
