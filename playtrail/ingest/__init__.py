"""Ingestion jobs that validate external data and convert it to typed tables or keyed messages."""
