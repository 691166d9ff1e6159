"""The annotated sparse matrix passed between stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class CellMatrix:
    """A cells x genes matrix in long form with its two axes.

    entries  (cell_idx, gene_idx, value): non-zero entries, unique key.
    cells    (cell_pos, cell_idx, cell_id): every cell on the axis, all-zero
             cells included; cell_pos is the axis order.
    genes    (gene_idx, gene_id): every gene on the axis, in gene_idx order.
    """

    entries: DataFrame
    cells: DataFrame
    genes: DataFrame

    def n_cells(self) -> int:
        return self.cells.count()

    def with_entries(self, entries: DataFrame) -> "CellMatrix":
        return CellMatrix(entries, self.cells, self.genes)


def dense_to_entries(df: DataFrame, id_col: str, vector_col: str,
                     key: str = "cell_idx", dim: str = "gene_idx") -> DataFrame:
    """Store dense vectors sparse: (key, dim, value) for every non-zero element."""
    return (df.select(F.col(id_col).alias(key), F.posexplode(vector_col).alias(dim, "value"))
            .filter(F.col("value") != 0)
            .select(key, F.col(dim).cast("long"), F.col("value").cast("double")))


def to_vectors(entries: DataFrame, axis: DataFrame, by: str = "cell") -> DataFrame:
    """Cell-major (``by='cell'``) or gene-major (``by='gene'``) sparse vectors.

    One row per member of ``axis`` (which holds ``cell_idx`` or
    ``gene_idx``): the other axis's keys ascending and the matching values;
    members without entries get empty arrays. A group is bounded by the size
    of the other axis.
    """
    own, other = ("cell_idx", "gene_idx") if by == "cell" else ("gene_idx", "cell_idx")
    packed = (entries.groupBy(own)
              .agg(F.sort_array(F.collect_list(F.struct(other, "value"))).alias("_e")))
    return (axis.select(own).join(packed, own, "left")
            .select(own,
                    F.coalesce(F.col(f"_e.{other}"), F.array().cast("array<long>"))
                    .alias("keys"),
                    F.coalesce(F.col("_e.value"), F.array().cast("array<double>"))
                    .alias("vals")))
