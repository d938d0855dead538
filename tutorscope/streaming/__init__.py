"""Structured Streaming jobs over the run log and learner attempts."""
