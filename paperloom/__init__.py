"""Research paper ingestion, search, question answering and answer evaluation on Spark."""

__version__ = "0.1.0"
