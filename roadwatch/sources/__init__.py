"""Readers and writers at the edges: feed bodies, seed and flat CSV text, the event store,
CSV exports and result tables."""
