"""Readers and writers for tables, cell lists, matrices, embeddings and graphs."""
