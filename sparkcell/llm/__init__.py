"""Preparing text corpora for language-model training as Spark jobs.

Each module holds one operator on DataFrames of texts or vectors, and beside it
the ready-to-run job over a folder of Parquet tables. Nothing else in the
library imports this subpackage.
"""
