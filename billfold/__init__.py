"""Subscription billing analytics on Spark, from invoice PDF ingestion to question answering."""

__version__ = "0.1.0"
