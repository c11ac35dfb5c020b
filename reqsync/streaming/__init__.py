"""Structured Streaming jobs over feed files and reviewed batches as they land."""
