"""Quality-control figures from the count matrix and its deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcell.functions.text import strip_whitespace

LATE_SECONDS = 7 * 24 * 3600


def cell_qc_metrics(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Per cell: total count, detected genes and unspliced total (0 when absent).

    ``entries`` (cell_idx, gene_idx, layer, value) hold both layers, so one
    aggregation gives all three.
    """
    counts = F.col("layer") == "counts"
    per_cell = entries.groupBy("cell_idx").agg(
        F.sum(F.when(counts, F.col("value"))).alias("total_counts"), F.count_if(counts).alias("n_genes"),
        F.sum(F.when(F.col("layer") == "unspliced", F.col("value"))).alias("unspliced_total"))
    return (cells.select("cell_idx", "sample_id").join(per_cell, "cell_idx", "left")
            .select("cell_idx", "sample_id",
                    F.coalesce(F.col("total_counts"), F.lit(0.0)).alias("total_counts"),
                    F.coalesce(F.col("n_genes"), F.lit(0)).cast("long").alias("n_genes"),
                    F.coalesce(F.col("unspliced_total"), F.lit(0.0)).alias("unspliced_total")))


def gene_detection_stats(counts: DataFrame, genes: DataFrame, n_cells: int) -> DataFrame:
    """Per gene: cells with an entry, total count and mean over all ``n_cells``."""
    g = counts.groupBy("gene_idx").agg(F.count(F.lit(1)).alias("n_cells"),
                                       F.sum("value").alias("total"))
    return (genes.select("gene_idx", "gene_id")
            .join(g, "gene_idx", "left")
            .select("gene_idx", "gene_id",
                    F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
                    F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
                    (F.coalesce(F.col("total"), F.lit(0.0)) / F.lit(float(n_cells)))
                    .alias("mean")))


def late_rows_by_sample(raw: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per library: rows, rows arriving more than a week after sequencing, share, last arrival."""
    lag = F.unix_micros("loaded_at") - F.unix_micros("sequenced_at")
    late = lag > F.lit(late_seconds * 1_000_000)
    return (raw.groupBy("sample_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(late).alias("n_late"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .select("sample_id", "n_rows", F.col("n_late").cast("long"),
                    (F.col("n_late") / F.col("n_rows")).alias("late_share"), "last_loaded_at"))


def cell_list_reasons(figures: DataFrame, cells: DataFrame, n_deviations: float = 5.0) -> DataFrame:
    """Why each cell stays off the kept-cell list: its first reason, or null for a cell to keep.

    ``empty`` cells have no genes; an ``unlistable_id`` would not read back as this one
    cell; an ``outlier`` lies more than ``n_deviations`` median deviations from its library's
    median, in the logarithm of its total or of its genes. ``figures`` are those of
    ``cell_qc_metrics``. Medians are exact; they hold one entry per different total, not per cell.
    """
    logs = {"log_total": F.log1p("total_counts"), "log_genes": F.log1p("n_genes")}
    table = figures.select("cell_idx", "sample_id", "total_counts", "n_genes").withColumns(logs)
    filled = table.filter(F.col("n_genes") > 0)
    medians = filled.groupBy("sample_id").agg(*(F.median(c).alias(f"{c}_m") for c in logs))
    spreads = (filled.join(medians, "sample_id").groupBy("sample_id")
               .agg(*(F.median(F.abs(F.col(c) - F.col(f"{c}_m"))).alias(f"{c}_d") for c in logs)))
    far = reduce(Column.__or__, (F.abs(F.col(c) - F.col(f"{c}_m")) > n_deviations * F.col(f"{c}_d") + 1e-9 for c in logs))
    shared = cells.groupBy("cell_id").agg(F.count(F.lit(1)).alias("holders"))
    bare = strip_whitespace("cell_id")
    unlistable = ((bare == "") | (bare != F.col("cell_id")) | F.col("cell_id").rlike(r"[\n\r]")
                  | (F.coalesce("holders", F.lit(2)) > 1))
    return (table.join(cells.select("cell_idx", "cell_id"), "cell_idx").join(shared, "cell_id", "left")
            .join(medians, "sample_id", "left").join(spreads, "sample_id", "left")
            .select("cell_idx", "cell_id", "sample_id", "total_counts", "n_genes",
                    F.when(F.col("n_genes") == 0, "empty").when(unlistable, "unlistable_id")
                    .when(far, "outlier").alias("reason")))
