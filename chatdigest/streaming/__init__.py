"""Structured Streaming jobs. Each resumes from its checkpoint and can run indefinitely."""
