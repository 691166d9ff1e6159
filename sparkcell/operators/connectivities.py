"""Edge weights of a kNN distance graph: fuzzy-set (umap) and adaptive Gaussian.

Both kernels work on per-source neighbour lists (bounded by k) and on the
union of an edge set with its reverse, which is a ``groupBy`` on the
unordered pair, so every step is an ordinary aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcell.session import ensure_package

SMOOTH_K_TOLERANCE = 1e-5
MIN_K_DIST_SCALE = 1e-3
BISECTION_STEPS = 64


def _sigmas(target: float) -> Callable:
    """Bisection for sigma with sum_j exp(-max(0, d_j - rho) / sigma) = target, for many cells at once.

    Starts at 1, doubles while no upper bound is known, halves the bracket
    otherwise, and stops once within the tolerance (at most 64 steps).
    """
    def search(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for dists, rho in batches:
            sizes = dists.str.len().to_numpy(np.int64)
            # One column per cell; what lies beyond a shorter list adds nothing to the sum.
            beyond = np.full((sizes.max(initial=0), len(sizes)), np.inf)
            cell = np.repeat(np.arange(len(sizes)), sizes)
            nth = np.arange(len(cell)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            beyond[nth, cell] = np.maximum(np.concatenate([*dists, np.zeros(0)]) - rho.to_numpy()[cell], 0.0)
            sigma, low, high = np.ones(len(sizes)), np.zeros(len(sizes)), np.full(len(sizes), np.inf)
            left = np.arange(len(sizes))
            for _ in range(BISECTION_STEPS):
                total = np.exp(-beyond / sigma[left]).sum(axis=0)
                off = np.abs(total - target) >= SMOOTH_K_TOLERANCE
                left, beyond, above = left[off], beyond[:, off], total[off] > target
                if not len(left):
                    break
                high[left[above]], low[left[~above]] = sigma[left[above]], sigma[left[~above]]
                sigma[left] = np.where(np.isinf(high[left]), sigma[left] * 2.0, (low[left] + high[left]) / 2.0)
            yield pd.Series(sigma)

    return F.pandas_udf(search, "double")


def umap_memberships(knn: DataFrame, k: int) -> DataFrame:
    """Directed memberships (src, dst, a) of the fuzzy simplicial set.

    rho is the smallest positive neighbour distance (0 if none); sigma
    solves sum_j a_ij = log2(k) and is floored at 1e-3 times the mean
    distance of the cell (counting its self distance 0), or of all cells
    when rho is 0.
    """
    ensure_package(knn.sparkSession)
    positive = F.min(F.when(F.col("distance") > 0, F.col("distance")))
    per_src = (knn.groupBy("src")
               .agg(F.collect_list(F.struct("dst", "distance")).alias("near"),
                    F.coalesce(positive, F.lit(0.0)).alias("rho"),
                    F.sum("distance").alias("dsum"),
                    F.count(F.lit(1)).alias("m")))
    global_row = per_src.agg(F.sum("dsum").alias("s"), F.sum(F.col("m") + 1).alias("c")).first()
    global_mean = float(global_row["s"] or 0.0) / float(global_row["c"] or 1)
    own_mean = F.col("dsum") / (F.col("m") + 1)
    floor = F.when(F.col("rho") > 0, F.lit(MIN_K_DIST_SCALE) * own_mean).otherwise(
        F.lit(MIN_K_DIST_SCALE * global_mean))
    edges = (per_src.withColumn("sigma", F.greatest(_sigmas(math.log2(k))("near.distance", "rho"), floor))
             .select("src", "rho", "sigma", F.inline("near")))
    a = (F.when((F.col("distance") - F.col("rho") <= 0) | (F.col("sigma") == 0), F.lit(1.0))
         .otherwise(F.exp(-(F.col("distance") - F.col("rho")) / F.col("sigma"))))
    return edges.select("src", "dst", a.alias("a"))


def _both_directions(edges: DataFrame, value: str) -> DataFrame:
    """(src, dst, fwd, rev): each pair of the union with both directed values."""
    fwd = edges.select("src", "dst", F.col(value).alias("fwd"),
                       F.lit(None).cast("double").alias("rev"))
    rev = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                       F.lit(None).cast("double").alias("fwd"), F.col(value).alias("rev"))
    return (fwd.unionByName(rev).groupBy("src", "dst")
            .agg(F.max("fwd").alias("fwd"), F.max("rev").alias("rev")))


def connectivities_umap(knn: DataFrame, k: int) -> DataFrame:
    """Fuzzy-union weights w = a + a' - a * a': (src, dst, weight), both directions."""
    pairs = _both_directions(umap_memberships(knn, k), "a")
    fa = F.coalesce(F.col("fwd"), F.lit(0.0))
    ra = F.coalesce(F.col("rev"), F.lit(0.0))
    return (pairs.select("src", "dst", (fa + ra - fa * ra).alias("weight"))
            .filter(F.col("weight") > 0))


def connectivities_gauss(knn: DataFrame) -> DataFrame:
    """Adaptive Gaussian weights on the union of both edge directions.

    s_i^2 is the median of the cell's squared neighbour distances. For a
    pair with distance d: w = sqrt(2 s_i s_j / (s_i^2 + s_j^2)) *
    exp(-d^2 / (s_i^2 + s_j^2)); with both widths 0 the weight is 1 at
    distance 0 and 0 otherwise. Zero weights are left out.
    """
    widths = (knn.groupBy("src")
              .agg(F.median(F.col("distance") * F.col("distance")).alias("s2")))
    pairs = _both_directions(knn.select("src", "dst", "distance"), "distance")
    d = F.coalesce(F.col("fwd"), F.col("rev"))
    wi = widths.select(F.col("src"), F.col("s2").alias("si2"))
    wj = widths.select(F.col("src").alias("dst"), F.col("s2").alias("sj2"))
    denom = F.col("si2") + F.col("sj2")
    both_zero = F.when(d == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    weight = F.when(denom == 0, both_zero).otherwise(
        F.sqrt(F.lit(2.0) * F.sqrt(F.col("si2")) * F.sqrt(F.col("sj2")) / denom)
        * F.exp(-(d * d) / denom))
    return (pairs.join(wi, "src").join(wj, "dst")
            .select("src", "dst", weight.alias("weight"))
            .filter(F.col("weight") > 0))


def neighbor_graph(knn: DataFrame, weights: DataFrame, keep_all: bool = False) -> DataFrame:
    """(src, dst, distance, weight) of every pair with a weight above 0.

    ``distance`` is null for pairs that are neighbours in the other direction only. With
    ``keep_all``, neighbours without a weight stay too, with weight 0.
    """
    return (knn.select("src", "dst", "distance")
            .join(weights.select("src", "dst", "weight"), ["src", "dst"], "full" if keep_all else "right")
            .select("src", "dst", "distance", F.coalesce("weight", F.lit(0.0)).alias("weight")))
