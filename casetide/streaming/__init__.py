"""Structured Streaming jobs that process new source files and resume from checkpoints."""
