"""Structured Streaming jobs. Each micro-batch is one commit to a lake."""
