"""Intermediate tables and input access shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkcell.session import ensure_package, scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by any path that Spark can read."""
    ensure_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later passes, and retries after a lost executor, start from the written
    files instead of repeating the work.
    """
    ensure_package(df.sparkSession)
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
