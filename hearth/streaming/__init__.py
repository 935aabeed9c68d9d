"""Structured Streaming queries over the broker topics, checkpointed and restartable."""
