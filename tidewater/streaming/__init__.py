"""Structured Streaming sources, stream transforms and idempotent sinks."""
