"""Cutting lineage in iterative and multi-pass jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from sparkcell.session import work_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` into the shared checkpoint folder.

    The data is written to ``spark.checkpoint.dir``, so later stages and
    retries after a lost executor start from the written files instead of
    the whole plan history. The frame is persisted while it is checkpointed:
    writing a checkpoint would otherwise compute the plan a second time.
    """
    work_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
