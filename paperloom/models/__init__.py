"""Model interfaces, offline models for dry runs, and models trained on the tables."""
