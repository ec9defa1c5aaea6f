"""Structured Streaming jobs over delivery files."""
