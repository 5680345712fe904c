"""Batch jobs over the loaded tables: sessions, trends, summaries and audits."""
