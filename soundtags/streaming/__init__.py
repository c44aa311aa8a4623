"""Structured Streaming jobs for the live scoring and featurising paths."""
