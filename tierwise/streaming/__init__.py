"""Structured Streaming jobs: loads arriving as files, merged as they come."""
