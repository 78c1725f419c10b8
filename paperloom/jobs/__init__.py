"""Batch jobs that write tables. Every job is safe to interrupt and restart."""
