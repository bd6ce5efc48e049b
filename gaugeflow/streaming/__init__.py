"""Structured Streaming jobs. Each is a checkpointed ``StreamJob``, ready to run."""
