"""Per-cell normalisation: counts per target total, then log1p."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAVORS = ("log1pCP10k",)


def cell_totals(entries: DataFrame) -> DataFrame:
    """(cell_idx, total) over all genes of each cell with entries."""
    return entries.groupBy("cell_idx").agg(F.sum("value").alias("total"))


def normalize_total(entries: DataFrame, target_sum: float = 1e4) -> DataFrame:
    """Scale each cell's entries to sum to ``target_sum``.

    The totals aggregate partially per cell before the shuffle and are
    joined back by cell; cells without entries produce no rows.
    """
    totals = cell_totals(entries)
    return (entries.join(totals, "cell_idx")
            .select("cell_idx", "gene_idx",
                    (F.lit(float(target_sum)) * F.col("value") / F.col("total")).alias("value")))


def log1p_values(entries: DataFrame) -> DataFrame:
    """Natural log of 1 + value; zeros stay zero (they are not stored)."""
    return entries.withColumn("value", F.log1p("value"))


def normalize_log1p(entries: DataFrame, target_sum: float = 1e4,
                    flavor: str = "log1pCP10k") -> DataFrame:
    """``ln(1 + target * x / total)`` per entry: the log1pCP10k flavor."""
    if flavor not in FLAVORS:
        raise ValueError(f"unknown normalisation flavor {flavor!r}; expected one of {FLAVORS}")
    return log1p_values(normalize_total(entries, target_sum))
