"""Size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Largest number of rows a table may have to be broadcast explicitly. A gene
# axis (tens of thousands of rows) fits; anything that grows with cells or
# entries is left to the planner, which broadcasts only what AQE measures
# below spark.sql.autoBroadcastJoinThreshold and otherwise sort-merges.
DEFAULT_BROADCAST_ROWS = 2_000_000


def small_table_bound(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows
