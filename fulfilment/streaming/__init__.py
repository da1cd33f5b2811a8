"""Structured Streaming jobs: the same operators as the batch jobs behind watermarked, checkpointed queries."""
