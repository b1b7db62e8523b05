"""Structured Streaming loaders for landed files."""
