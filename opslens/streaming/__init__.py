"""Structured Streaming forms of the landing-message and event-log jobs."""
