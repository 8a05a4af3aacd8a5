"""Credit-card statement analytics on Spark, from file ingestion to reporting."""

__version__ = "0.1.0"
