"""Structured Streaming jobs that keep facts current as files land."""
