"""Structured Streaming jobs that update stored tables and resume from checkpoints."""
