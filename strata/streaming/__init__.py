"""Structured Streaming jobs with checkpointed state and restart-safe outputs."""
