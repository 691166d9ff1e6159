"""Upstream embeddings: validity checks, points for neighbour search, sparse form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMBEDDING_DIM = 16


def _finite(arr: F.Column) -> F.Column:
    return F.coalesce(F.forall(arr, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf")))),
                      F.lit(False))


def _shape_reason(dim: int) -> F.Column:
    return (F.when(F.col("coords").isNull(), F.lit("null_coords"))
            .when(F.size("coords") != dim, F.lit("wrong_length"))
            .when(~_finite(F.col("coords")), F.lit("non_finite")))


def embedding_problems(emb: DataFrame, cells: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Every unusable embedding row with its first failing rule.

    Rules in order: null_coords, wrong_length, non_finite, unknown_cell, and
    conflicting when the cell has another row passing the earlier checks
    with different coords. Exact copies of passing rows are not returned.
    """
    known = cells.select("cell_idx").distinct().withColumn("_known", F.lit(True))
    tagged = (emb.join(known, "cell_idx", "left")
              .withColumn("reason", F.coalesce(
                  _shape_reason(dim),
                  F.when(F.col("_known").isNull(), F.lit("unknown_cell")))))
    passing = tagged.filter(F.col("reason").isNull())
    variants = (passing.groupBy("cell_idx")
                .agg(F.count_distinct(F.col("coords")).alias("_variants")))
    out = (tagged.join(variants, "cell_idx", "left")
           .withColumn("reason", F.coalesce(
               F.col("reason"), F.when(F.col("_variants") > 1, F.lit("conflicting")))))
    return out.filter(F.col("reason").isNotNull()).select("cell_idx", "cell_id", "reason")


def valid_points(emb: DataFrame, cells: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Usable points (cell_idx, cell_id, coords): copies once, conflicting cells out."""
    ok = (emb.filter(_shape_reason(dim).isNull())
          .join(cells.select("cell_idx").distinct(), "cell_idx", "left_semi"))
    per_cell = (ok.groupBy("cell_idx")
                .agg(F.count_distinct("coords").alias("_variants"),
                     F.min("cell_id").alias("cell_id"), F.first("coords").alias("coords")))
    return per_cell.filter(F.col("_variants") == 1).select("cell_idx", "cell_id", "coords")


def as_points(valid: DataFrame, id_col: str = "cell_idx", vec_col: str = "coords") -> DataFrame:
    """(id, vector) for the neighbour search."""
    return valid.select(F.col(id_col).alias("id"),
                        F.col(vec_col).cast("array<double>").alias("vector"))


def embedding_entries(valid: DataFrame) -> DataFrame:
    """Sparse form (cell_idx, dim, value): non-zero coordinates only."""
    return (valid.select("cell_idx", F.posexplode("coords").alias("dim", "value"))
            .filter(F.col("value") != 0)
            .select("cell_idx", F.col("dim").cast("int"), "value"))


def dense_points(points: DataFrame) -> DataFrame:
    """Vector-table points (vec_id, embedding) with finite values, as doubles."""
    return (points.filter(F.col("embedding").isNotNull() & _finite(F.col("embedding")))
            .select(F.col("vec_id").alias("id"),
                    F.col("embedding").cast("array<double>").alias("vector")))


__all__ = ["embedding_problems", "valid_points", "as_points", "embedding_entries",
           "dense_points"]
