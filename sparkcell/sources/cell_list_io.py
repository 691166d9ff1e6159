"""Kept-cell lists stored as text files (optionally gzip), one id per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_cell_list_lines(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Raw lines of one list file as (list_name, line_no, line).

    A gzip file is not splittable, so it is read by one task in file order
    and ``monotonically_increasing_id`` numbers its lines in that order; an
    uncompressed file split across tasks keeps the order too, because the ids
    grow with the partition index. Pass the result to ``read_cell_list``,
    ``resolve_cell_list`` or ``cell_list_problems``.
    """
    return (spark.read.text(path)
            .select(F.lit(list_name).alias("list_name"),
                    F.monotonically_increasing_id().alias("line_no"),
                    F.col("value").alias("line")))


def write_cell_list(cells: DataFrame, path: str, order_col: str = "cell_idx") -> None:
    """Write ``cell_id`` of every row as gzip text, one per line; part files follow the order."""
    (cells.repartitionByRange(order_col).sortWithinPartitions(order_col).select(F.col("cell_id").alias("value"))
     .write.mode("overwrite").option("compression", "gzip").text(path))
