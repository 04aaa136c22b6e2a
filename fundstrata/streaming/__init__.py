"""Structured Streaming jobs. Each run resumes from its checkpoint, processes the available data and stops."""
