"""Streaming tables updated incrementally from claims, evidence links and model calls."""
