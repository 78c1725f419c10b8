"""Structured Streaming jobs. Each run processes all available data and then stops."""
