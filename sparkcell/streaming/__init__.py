"""Structured Streaming ingest of count deliveries and PCA submissions."""
