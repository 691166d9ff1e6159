"""Joining many rows to one row per key when a few keys hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy when it holds at least this share of all rows, so there are at most 1,000 of them.
HEAVY_SHARE = 0.001


def join_per_key(rows: DataFrame, keyed: DataFrame, on: list[str], count: str, spread: str) -> DataFrame:
    """``rows`` left-joined with ``keyed``, which has one row per key and says in ``count`` how many rows hold it.

    Heavy keys are broadcast, and their rows are then dealt out by the column
    ``spread`` instead of meeting in one task. All other keys are shuffled. ``count``
    comes along; it is null for rows without a match.
    """
    total = keyed.agg(F.sum(count)).first()[0] or 0
    is_heavy = F.col(count) >= max(1.0, HEAVY_SHARE * total)
    values = [c for c in keyed.columns if c not in on]
    found = F.struct(*values)
    heavy = keyed.filter(is_heavy).select(*on, found.alias("_heavy"))
    light = keyed.filter(~is_heavy).select(*on, F.lit(0).cast("long").alias("_salt"), found.alias("_light"))
    salt = F.when(F.col("_heavy").isNull(), 0).otherwise(F.xxhash64(spread)).cast("long")
    joined = (rows.join(F.broadcast(heavy), on, "left").withColumn("_salt", salt)
              .join(light, [*on, "_salt"], "left")
              .withColumn("_found", F.coalesce("_heavy", "_light")))
    return joined.select(*rows.columns, *(F.col("_found").getField(v).alias(v) for v in values))
