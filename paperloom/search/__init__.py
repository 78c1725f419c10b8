"""Batch keyword, vector and hybrid search, and the supporting indexes."""
