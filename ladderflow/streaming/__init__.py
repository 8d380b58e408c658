"""Continuous jobs on Structured Streaming, resumable from their checkpoints."""
