"""Analytic operators over count matrices, embeddings and graphs."""
