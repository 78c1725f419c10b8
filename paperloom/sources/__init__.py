"""I/O for datasets, files, file hosts and stored tables."""
