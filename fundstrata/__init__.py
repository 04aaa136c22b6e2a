"""A PySpark data warehouse for fund distribution: feed ingestion, version history and campaign marts."""

__version__ = "0.1.0"
