"""Structured Streaming jobs: continuous ingestion and running counts over landed feed
bodies, and once-only import of seed files."""
