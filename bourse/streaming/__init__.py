"""Structured Streaming jobs that keep silver and gold current as raw rows arrive."""
