"""Structured Streaming jobs that consume the feeds and the raw directory."""
