"""Structured Streaming versions of the telemetry jobs."""
