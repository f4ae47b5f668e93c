"""Structured Streaming forms of the event-cleaning, daily-count and gateway-load jobs."""
