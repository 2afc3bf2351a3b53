"""Structured Streaming jobs. All resume from their checkpoint with exactly-once semantics."""
