"""Structured Streaming jobs and the service that runs them concurrently."""
