"""Structured Streaming jobs. Each resumes from its checkpoint if given the same output folder."""
