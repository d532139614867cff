"""Structured Streaming jobs with checkpointed, restart-safe sinks."""
