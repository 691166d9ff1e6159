"""Neighbour graphs stored as compressed rows with one shared cell id list.

Cells take 0-based positions by key. Each graph is one row per source
position: destination positions ascending and their values. Reading maps
positions back to keys through the shared id table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcell.functions.ranking import add_positions


def cell_positions(cells: DataFrame) -> DataFrame:
    """(pos, cell_idx, cell_id) by cell_idx order."""
    return add_positions(cells.select("cell_idx", "cell_id"), ["cell_idx"])


def graph_to_csr(edges: DataFrame, ids: DataFrame, value: str) -> DataFrame:
    """(row, indices, values) for the pairs with a non-null ``value``."""
    src = ids.select(F.col("cell_idx").alias("src"), F.col("pos").alias("_ps"))
    dst = ids.select(F.col("cell_idx").alias("dst"), F.col("pos").alias("_pd"))
    rows = (edges.filter(F.col(value).isNotNull()).join(src, "src").join(dst, "dst")
            .groupBy(F.col("_ps").alias("row"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col("_pd").alias("c"),
                                                      F.col(value).alias("v")))).alias("_e")))
    return rows.select("row", F.col("_e.c").alias("indices"), F.col("_e.v").alias("values"))


def write_graph(graph: DataFrame, cells: DataFrame, path: str) -> None:
    """Save distances and connectivities of (src, dst, distance, weight) with the ids."""
    base = path.rstrip("/")
    ids = cell_positions(cells)
    ids.write.mode("overwrite").parquet(f"{base}/cell_ids")
    ids = graph.sparkSession.read.parquet(f"{base}/cell_ids")
    graph_to_csr(graph, ids, "distance").write.mode("overwrite").parquet(f"{base}/distances")
    graph_to_csr(graph, ids, "weight").write.mode("overwrite").parquet(f"{base}/connectivities")


def _expand(csr: DataFrame, ids: DataFrame, value: str) -> DataFrame:
    src = ids.select(F.col("pos").alias("row"), F.col("cell_idx").alias("src"))
    dst = ids.select(F.col("pos").alias("_c"), F.col("cell_idx").alias("dst"))
    return (csr.select("row", F.explode(F.arrays_zip("indices", "values")).alias("e"))
            .select("row", F.col("e.indices").alias("_c"), F.col("e.values").alias(value))
            .join(src, "row").join(dst, "_c").select("src", "dst", value))


def read_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """((src, dst, distance, weight), ids) restored from ``path``."""
    base = path.rstrip("/")
    ids = spark.read.parquet(f"{base}/cell_ids")
    dist = _expand(spark.read.parquet(f"{base}/distances"), ids, "distance")
    conn = _expand(spark.read.parquet(f"{base}/connectivities"), ids, "weight")
    graph = dist.join(conn, ["src", "dst"], "full").select("src", "dst", "distance", "weight")
    return graph, ids
