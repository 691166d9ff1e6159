"""Dense 0-based positions without a single-task global window.

``row_number()`` over a window without ``partitionBy`` (or over one huge
partition key) sorts every row in one task. Positions are instead built from
a range partitioning: each range partition numbers its own rows, the
per-partition counts (one row per partition and key) give running offsets,
and the two are added. The numbered partitions are persisted before the counts
are taken, so both sides read one run of the range exchange: its boundaries
come from sampling and could differ between two separate runs. A lost cached
block is rebuilt from the same exchange, so it keeps the same boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def add_positions(df: DataFrame, order_cols: Sequence[str | Column], by: Sequence[str] = (),
                  name: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based rank of each row within its ``by`` group.

    ``order_cols`` must order the rows of a group totally (include a unique
    key), otherwise equal rows get an arbitrary but distinct order.
    """
    by = list(by)
    order_cols = list(order_cols)
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(num_partitions, *by, *order_cols)
              .withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid", *by).orderBy(*order_cols)
    local = (ranged.withColumn("_local", F.row_number().over(local_w) - 1)
             .persist(StorageLevel.MEMORY_AND_DISK))
    counts = local.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *by,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, ["_pid", *by])
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_off", "_local"))
