"""Scans and sinks: input tables, file feeds and stored output tables."""
