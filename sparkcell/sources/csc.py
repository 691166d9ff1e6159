"""Compressed-column blocks: genes x cells CSC, cut into blocks of cells.

A block row holds up to ``block_size`` consecutive cell positions with
``indptr`` (offsets per cell), ``indices`` (gene positions) and ``data``.
Packing groups entries by block (each group bounded by the block size);
expanding is pure Spark SQL: slice each cell's range and explode.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcell.session import ensure_package

BLOCK_SIZE = 1024
BLOCK_SCHEMA = ("block long, first_cell long, n_cells long, indptr array<long>, "
                "indices array<long>, data array<double>, n_genes long, n_cells_total long")


def matrix_to_csc_blocks(entries: DataFrame, cell_axis: DataFrame, gene_axis: DataFrame,
                         block_size: int = BLOCK_SIZE) -> DataFrame:
    """Pack entries (cell_idx, gene_idx, value) as CSC blocks of cell positions.

    ``cell_axis`` and ``gene_axis`` hold (idx, pos). Cells without entries
    give equal consecutive offsets.
    """
    ensure_package(entries.sparkSession)
    n_cells_total = cell_axis.count()
    n_genes = gene_axis.count()
    cpos = cell_axis.select(F.col("idx").alias("cell_idx"), F.col("pos").alias("cpos"))
    gpos = (gene_axis.select(F.col("idx").alias("gene_idx"),
                                               F.col("pos").alias("gpos")))
    keyed = (entries.join(cpos, "cell_idx").join(gpos, "gene_idx")
             .select(F.floor(F.col("cpos") / block_size).cast("long").alias("block"),
                     (F.col("cpos") % block_size).cast("long").alias("j"),
                     F.col("gpos").cast("long"), F.col("value").cast("double")))
    n_blocks = (n_cells_total + block_size - 1) // block_size
    spark = entries.sparkSession
    all_blocks = spark.range(n_blocks).select(
        F.col("id").alias("block"), F.lit(-1).cast("long").alias("j"),
        F.lit(-1).cast("long").alias("gpos"), F.lit(0.0).alias("value"))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        b = int(pdf["block"].iloc[0])
        first = b * block_size
        n = min(block_size, n_cells_total - first)
        real = pdf[pdf["j"] >= 0]
        j = real["j"].to_numpy(np.int64)
        g = real["gpos"].to_numpy(np.int64)
        v = real["value"].to_numpy(np.float64)
        order = np.lexsort((g, j))
        counts = np.bincount(j, minlength=n) if len(j) else np.zeros(n, dtype=np.int64)
        indptr = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        return pd.DataFrame({"block": [b], "first_cell": [first], "n_cells": [n],
                             "indptr": [indptr.tolist()], "indices": [g[order].tolist()],
                             "data": [v[order].tolist()], "n_genes": [n_genes],
                             "n_cells_total": [n_cells_total]})

    return keyed.unionByName(all_blocks).groupBy("block").applyInPandas(pack, BLOCK_SCHEMA)


def write_csc(blocks: DataFrame, cell_axis: DataFrame, gene_axis: DataFrame, path: str,
              compression: str = "snappy") -> None:
    """Save the blocks with both axes (idx, pos, id) as Parquet."""
    base = path.rstrip("/")
    blocks.write.mode("overwrite").option("compression", compression).parquet(f"{base}/blocks")
    cell_axis.write.mode("overwrite").parquet(f"{base}/cells")
    gene_axis.write.mode("overwrite").parquet(f"{base}/genes")


def read_csc(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    base = path.rstrip("/")
    return (spark.read.parquet(f"{base}/blocks"), spark.read.parquet(f"{base}/cells"),
            spark.read.parquet(f"{base}/genes"))


def csc_blocks_to_positions(blocks: DataFrame) -> DataFrame:
    """Expand blocks to (cpos, gpos, value), one row per stored value."""
    per_cell = blocks.select(
        "first_cell", "indptr", "indices", "data", "n_genes", "n_cells_total",
        F.posexplode(F.slice("indptr", 1, F.size("indptr") - 1)).alias("j", "start"))
    length = F.element_at("indptr", F.col("j") + 2) - F.col("start")
    cells = per_cell.select(
        (F.col("first_cell") + F.col("j")).alias("cpos"), "n_genes", "n_cells_total",
        F.arrays_zip(F.slice("indices", F.col("start") + 1, length).alias("g"),
                     F.slice("data", F.col("start") + 1, length).alias("v")).alias("z"))
    return (cells.filter(F.size("z") > 0)
            .select("cpos", "n_genes", "n_cells_total", F.explode("z").alias("e"))
            .select("cpos", F.col("e.g").alias("gpos"), F.col("e.v").alias("value"),
                    "n_genes", "n_cells_total"))


def csc_blocks_to_entries(blocks: DataFrame, cell_axis: DataFrame,
                          gene_axis: DataFrame) -> DataFrame:
    """(cell_idx, cell_id, gene_idx, gene_id, value); positions outside the shape fail."""
    pos = csc_blocks_to_positions(blocks)
    bad = pos.filter((F.col("gpos") < 0) | (F.col("gpos") >= F.col("n_genes"))
                     | (F.col("cpos") < 0) | (F.col("cpos") >= F.col("n_cells_total")))
    if bad.limit(1).count() > 0:
        raise ValueError("compressed blocks hold positions outside the matrix shape")
    cells = cell_axis.select(F.col("pos").alias("cpos"), F.col("idx").alias("cell_idx"),
                             F.col("id").alias("cell_id"))
    genes = (gene_axis.select(F.col("pos").alias("gpos"),
                                                F.col("idx").alias("gene_idx"),
                                                F.col("id").alias("gene_id")))
    return (pos.join(cells, "cpos").join(genes, "gpos")
            .select("cell_idx", "cell_id", "gene_idx", "gene_id", "value"))
