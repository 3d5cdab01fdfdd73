"""Structured Streaming jobs. Each checkpoints under its root path and can be restarted."""
