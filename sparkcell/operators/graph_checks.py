"""Rule checks of a weighted neighbour graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REL_TOLERANCE = 1e-9


def check_graph(graph: DataFrame, k: int) -> DataFrame:
    """Violations (rule, src, dst) of a graph (src, dst, distance, weight).

    asymmetric: the reverse pair is missing or its weight differs by more
    than 1e-9 relative; out_of_range: weight null, non-finite, <= 0 or > 1;
    self_edge: src = dst; degree: a src whose number of non-null distances
    is not k - 1 (dst null).
    """
    g = graph.select("src", "dst", "distance", "weight")
    rev = g.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                   F.col("weight").alias("_rw"), F.lit(True).alias("_has_rev"))
    both = g.join(rev, ["src", "dst"], "left")
    w, rw = F.col("weight"), F.col("_rw")
    differs = (F.abs(w - rw) > F.lit(REL_TOLERANCE) * F.greatest(F.abs(w), F.abs(rw)))
    asym = both.filter(F.col("_has_rev").isNull() | F.coalesce(differs, F.lit(True))) \
        .select(F.lit("asymmetric").alias("rule"), "src", "dst")
    bad_range = g.filter(w.isNull() | F.isnan(w) | (F.abs(w) == F.lit(float("inf")))
                         | (w <= 0) | (w > 1)) \
        .select(F.lit("out_of_range").alias("rule"), "src", "dst")
    self_edge = g.filter(F.col("src") == F.col("dst")) \
        .select(F.lit("self_edge").alias("rule"), "src", "dst")
    degree = (g.groupBy("src").agg(F.count("distance").alias("_n"))
              .filter(F.col("_n") != k - 1)
              .select(F.lit("degree").alias("rule"), "src", F.lit(None).cast("long").alias("dst")))
    return asym.unionByName(bad_range).unionByName(self_edge).unionByName(degree)
