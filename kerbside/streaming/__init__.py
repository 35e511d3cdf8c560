"""Structured Streaming jobs for ingestion and incrementally maintained tables."""
