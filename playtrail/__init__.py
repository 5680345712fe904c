"""Viewing-log analytics on Spark: ingestion, sessionization, trends, delivery audits and models."""

__version__ = "0.1.0"
