"""Kept-cell lists: reading raw lines, resolving ids to cells, reporting problems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcell.functions.ranking import add_positions
from sparkcell.functions.text import strip_whitespace


def stripped_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their stripped id: (list_name, line_no, cell_id)."""
    return (lines.select("list_name", "line_no", strip_whitespace("line").alias("cell_id"))
            .filter(F.length("cell_id") > 0))


def read_cell_list(lines: DataFrame) -> DataFrame:
    """Each list in line order: (list_name, pos, cell_id), repeats kept.

    ``lines`` holds (list_name, line_no, line). Copies of a raw line (same
    line_no) count once.
    """
    kept = stripped_lines(lines.dropDuplicates(["list_name", "line_no"]))
    return (add_positions(kept, ["line_no"], by=["list_name"])
            .select("list_name", "pos", "cell_id"))


def _first_occurrences(lines: DataFrame) -> DataFrame:
    kept = stripped_lines(lines.dropDuplicates(["list_name", "line_no"]))
    return (kept.groupBy("list_name", "cell_id")
            .agg(F.min("line_no").alias("first_line")))


def resolve_cell_list(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Lists resolved to cells: (list_name, pos, cell_idx, cell_id).

    An id keeps its first position; unknown ids are left out; an id shared by
    several cells gives one row per cell, all at the same position.
    """
    firsts = _first_occurrences(lines)
    matched_ids = firsts.join(cells.select("cell_id").distinct(), "cell_id", "left_semi")
    ranked = add_positions(matched_ids, ["first_line"], by=["list_name"])
    return (ranked.join(cells.select("cell_idx", "cell_id"), "cell_id")
            .select("list_name", "pos", "cell_idx", "cell_id"))


def cell_list_problems(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Problem lines: 'unknown', then 'repeated', then 'ambiguous'.

    Each non-blank line gets at most the first problem that applies; clean
    and blank lines are not returned.
    """
    kept = stripped_lines(lines.dropDuplicates(["list_name", "line_no"]))
    firsts = _first_occurrences(lines)
    per_id = cells.groupBy("cell_id").agg(F.count(F.lit(1)).alias("_n_cells"))
    tagged = (kept.join(firsts, ["list_name", "cell_id"])
              .join(per_id, "cell_id", "left")
              .withColumn("problem",
                          F.when(F.col("_n_cells").isNull(), F.lit("unknown"))
                          .when(F.col("line_no") > F.col("first_line"), F.lit("repeated"))
                          .when(F.col("_n_cells") > 1, F.lit("ambiguous"))))
    return (tagged.filter(F.col("problem").isNotNull())
            .select("list_name", "line_no", "cell_id", "problem"))


def kept_cells(lines: DataFrame, cells: DataFrame, list_name: str = "qc_pass") -> DataFrame:
    """The cells of one list with their list positions: (cell_pos, cell_idx, cell_id)."""
    resolved = resolve_cell_list(lines.filter(F.col("list_name") == list_name), cells)
    return resolved.select(F.col("pos").alias("cell_pos"), "cell_idx", "cell_id")


__all__ = ["read_cell_list", "resolve_cell_list", "cell_list_problems", "kept_cells",
           "stripped_lines"]
