"""Settling raw count deliveries into one current count matrix.

Deliveries repeat rows (re-sent files), correct earlier rows with a later
``loaded_at``, and carry invalid rows (null or negative values, unknown cell
or gene keys). Validation tags each row with its first failing rule; the
merge keeps, per (cell, gene, layer), the valid row that arrived last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


RAW_COLUMNS = ["cell_idx", "gene_idx", "value", "layer", "sample_id",
               "sequenced_at", "loaded_at"]


def _with_membership(raw: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    cell_keys = cells.select("cell_idx").distinct().withColumn("_cell_ok", F.lit(True))
    gene_keys = genes.select("gene_idx").distinct().withColumn("_gene_ok", F.lit(True))
    return (raw.join(gene_keys, "gene_idx", "left")
            .join(cell_keys, "cell_idx", "left"))


def rejection_reason() -> F.Column:
    """First failing rule of a count row (null when the row is valid)."""
    return (F.when(F.col("value").isNull(), F.lit("null_value"))
            .when(F.col("value") < 0, F.lit("negative_value"))
            .when(F.col("_cell_ok").isNull(), F.lit("unknown_cell"))
            .when(F.col("_gene_ok").isNull(), F.lit("unknown_gene")))


def tag_counts(raw: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Raw rows with a ``reason`` column: null for valid rows."""
    return (_with_membership(raw.select(*RAW_COLUMNS), cells, genes)
            .withColumn("reason", rejection_reason())
            .drop("_cell_ok", "_gene_ok"))


def quarantine_counts(raw: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Every count row that cannot enter the matrix, with its first failing rule.

    Repeated input rows give repeated output rows; valid rows (zeros,
    fractions and rows later superseded included) are not returned.
    """
    return (tag_counts(raw, cells, genes).filter(F.col("reason").isNotNull())
            .select(*RAW_COLUMNS, "reason"))


def valid_counts(raw: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Rows with a non-null, non-negative value and known cell and gene keys."""
    cell_keys = cells.select("cell_idx")
    gene_keys = genes.select("gene_idx")
    return (raw.filter(F.col("value").isNotNull() & (F.col("value") >= 0))
            .join(gene_keys, "gene_idx", "left_semi")
            .join(cell_keys, "cell_idx", "left_semi"))


def latest_per_key(rows: DataFrame, keys=("cell_idx", "gene_idx", "layer")) -> DataFrame:
    """Keep per key the row with the greatest ``loaded_at``, ties by greatest value.

    ``max_by`` aggregates partially before the shuffle, so exact copies and
    repeated deliveries of a hot key collapse map-side. The result does not
    depend on arrival order and merging a delivery twice changes nothing.
    """
    order = F.struct("loaded_at", "value", "sample_id")
    winner = F.max_by(F.struct("value", "sample_id", "loaded_at"), order)
    return (rows.groupBy(*keys).agg(winner.alias("_w"))
            .select(*keys, "_w.value", "_w.sample_id", "_w.loaded_at"))


def merge_counts(raw: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    """The current count table: one row per (cell_idx, gene_idx, layer).

    Zero values stay as current values here; the matrix reader drops them.
    """
    merged = latest_per_key(valid_counts(raw, cells, genes))
    return merged.select("cell_idx", "gene_idx", "layer", "value", "sample_id", "loaded_at")


def require_layer(raw: DataFrame, layer: str) -> None:
    """Fail when the raw table holds no row of ``layer``."""
    if raw.filter(F.col("layer") == layer).limit(1).count() == 0:
        raise ValueError(f"layer {layer!r} has no rows")


def count_entries(raw: DataFrame, cells: DataFrame, genes: DataFrame,
                  layer: str = "counts", check_layer: bool = True) -> DataFrame:
    """Non-zero current entries (cell_idx, gene_idx, value) of one layer."""
    if check_layer:
        require_layer(raw, layer)
    layer_rows = raw.filter(F.col("layer") == layer)
    # One shuffle by cell: the merge (keyed by cell, gene, layer) and every
    # later per-cell step (totals, normalisation, joins on cell_idx) reuse it.
    by_cell = valid_counts(layer_rows, cells, genes).repartition("cell_idx")
    merged = latest_per_key(by_cell)
    return merged.filter(F.col("value") != 0).select("cell_idx", "gene_idx", "value")


def layered_entries(raw: DataFrame, cells: DataFrame, genes: DataFrame,
                    layers: list[str]) -> DataFrame:
    """Non-zero current entries (cell_idx, gene_idx, layer, value) of several layers.

    One scan and one shuffle by cell serve every layer; filter by ``layer``
    afterwards (Spark reuses the shared exchange).
    """
    rows = raw.filter(F.col("layer").isin(layers))
    by_cell = valid_counts(rows, cells, genes).repartition("cell_idx")
    merged = latest_per_key(by_cell)
    return merged.filter(F.col("value") != 0).select("cell_idx", "gene_idx", "layer", "value")


def read_count_matrix(raw: DataFrame, cells: DataFrame, genes: DataFrame,
                      layer: str = "counts") -> DataFrame:
    """One layer of the count matrix with both ids, corrections settled.

    Cells and genes without entries have no rows here but remain on the
    axis tables.
    """
    entries = count_entries(raw, cells, genes, layer)
    gene_ids = genes.select("gene_idx", "gene_id")
    return (entries.join(cells.select("cell_idx", "cell_id"), "cell_idx")
            .join(gene_ids, "gene_idx")
            .select("cell_idx", "cell_id", "gene_idx", "gene_id", "value"))
