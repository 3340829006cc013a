"""Structured Streaming jobs. Each keeps its own checkpoint and resumes where it stopped."""
