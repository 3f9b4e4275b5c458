"""Structured Streaming jobs. Each resumes from its checkpoint, and results don't depend on batch boundaries."""
