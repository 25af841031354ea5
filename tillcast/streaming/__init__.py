"""Structured Streaming jobs. Each job resumes from its checkpoint and never drops late data."""
