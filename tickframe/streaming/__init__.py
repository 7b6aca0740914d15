"""Structured Streaming jobs and incremental table maintenance."""
