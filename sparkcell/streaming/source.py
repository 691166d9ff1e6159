"""Reading a Parquet table as a stream of files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from sparkcell.sources.fs import is_dir

# Enough for all cores of a cluster, and little enough to redo after a stop.
BATCH_BYTES = 2 << 30


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table, about ``BATCH_BYTES`` or ``max_files_per_trigger`` per micro-batch.

    ``path`` may be a table folder or a single Parquet file; a single file is
    streamed from its folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)
