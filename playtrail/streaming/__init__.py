"""Structured Streaming jobs and utilities for replaying stored tables through them."""
