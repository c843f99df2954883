"""Structured Streaming versions of change detection, enrichment and refresh."""
