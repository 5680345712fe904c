"""Readers and writers for CSV files, message topics, Parquet tables and databases."""
