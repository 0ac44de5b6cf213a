"""Structured Streaming jobs that keep the movement tables current as extracts land."""
