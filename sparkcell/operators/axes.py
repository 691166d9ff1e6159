"""Matrix axes: positions, string ids and the feature annotation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcell.functions.ranking import add_positions


def axis_positions(axis: DataFrame, idx_col: str, id_col: str, prefix: str) -> DataFrame:
    """(idx, pos, id) for one axis.

    ``pos`` is the 0-based rank of the key; ``id`` is the stored id byte for
    byte, or ``prefix`` followed by ``pos`` where the id is null.
    """
    ranked = add_positions(axis.select(F.col(idx_col).alias("idx"),
                                       F.col(id_col).cast("string").alias("_raw_id")),
                           ["idx"])
    return ranked.select(
        "idx", "pos",
        F.coalesce(F.col("_raw_id"), F.concat(F.lit(prefix), F.col("pos").cast("string")))
        .alias("id"))


def chosen_ids(axis: DataFrame, idx_col: str, lists: Sequence[str], prefix: str) -> DataFrame:
    """(idx, pos, id) from the first of ``lists`` that the stored axis has as a column.

    The choice is for the whole axis, so a null entry of the chosen list becomes
    ``prefix`` and its position even if another list has an id there. An axis with none
    of the lists is numbered throughout.
    """
    found = next((name for name in lists if name in axis.columns), None)
    ids = axis if found else axis.withColumn("no_id", F.lit(None).cast("string"))
    return axis_positions(ids, idx_col, found or "no_id", prefix)


def resolve_axis_ids(cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Both axes as (axis, idx, pos, id) with the ``cell_`` / ``gene_`` fallbacks."""
    cell_axis = axis_positions(cells, "cell_idx", "cell_id", "cell_")
    gene_axis = axis_positions(genes, "gene_idx", "gene_id", "gene_")
    return (cell_axis.select(F.lit("cell").alias("axis"), "idx", "pos", "id")
            .unionByName(gene_axis.select(F.lit("gene").alias("axis"), "idx", "pos", "id")))


def feature_table(genes: DataFrame) -> DataFrame:
    """The feature annotation stored with a normalised matrix.

    name repeats the id, feature_type is 'Gene Expression' and genome is
    empty for every gene, whatever the annotation holds.
    """
    gene_axis = axis_positions(genes, "gene_idx", "gene_id", "gene_")
    return gene_axis.select(
        "pos", F.col("idx").alias("gene_idx"), "id", F.col("id").alias("name"),
        F.lit("Gene Expression").alias("feature_type"), F.lit("").alias("genome"))


def cell_vectors(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """One sparse vector per cell: ascending gene keys and matching values.

    Cells without entries get two empty arrays. Each group is one cell, so a
    group is bounded by the number of genes.
    """
    packed = (entries.groupBy("cell_idx")
              .agg(F.sort_array(F.collect_list(F.struct("gene_idx", "value"))).alias("_e")))
    empty_long = F.array().cast("array<long>")
    empty_double = F.array().cast("array<double>")
    return (cells.select("cell_idx").join(packed, "cell_idx", "left")
            .select("cell_idx",
                    F.coalesce(F.col("_e.gene_idx"), empty_long).alias("genes"),
                    F.coalesce(F.col("_e.value"), empty_double).alias("vals")))
