"""Structured Streaming jobs driven by the delivered-file manifest."""
