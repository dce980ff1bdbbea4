"""Structured Streaming jobs that give the same final answers as the batch jobs."""
