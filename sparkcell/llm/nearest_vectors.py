"""Approximate nearest neighbours by inner product, by counting collisions.

Vectors are dealt to blocks, and each block is indexed by random projections: one sorted
array of projected values per direction. A query opens a window around its own projected
value in every array. Vectors inside a window collide with it there; those that collide
in most directions are verified with their exact inner product. While too few do, all
windows widen, which only adds their new ends (virtual rehashing).

One more coordinate makes all vectors equally long, so that the largest inner product is
the smallest distance. Every block gives its own best, and the best of those are the
result, so a block's size changes the cost and not what can be found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcell.llm.tables import read_table, stored
from sparkcell.llm.vectors import matrix, packed, usable

BLOCK_ROWS, QUERY_ROWS = 8000, 2000
# Queries that widen their windows together; bounds the table of collision counts.
TOGETHER = 500
# Windows start at this half width, for vectors of length 1 in one dimension, and widen by this factor.
HALF_WIDTH, WIDEN = 1.2, 1.07
# A vector is a candidate when it collides in this share of the directions.
COLLISIONS = 0.8
# Windows widen until there are this many candidates for each result, and this share of the block.
LEAST_SHARE = 0.2


class CollisionIndex:
    """Sorted projections of one block of vectors, all scaled to length 1 by a further coordinate."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors = vectors
        size = vectors.shape[1] + 1
        # Orthogonal directions see different parts of a difference, which random ones don't.
        self.directions = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
        places = (np.column_stack([vectors, rest]) / longest) @ self.directions
        self.order = places.argsort(0).T.copy()
        self.sorted = np.sort(places, 0).T.copy()

    def candidates(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, the rows that collide with it in most directions; at least ``k`` if there are as many."""
        n, m = len(self.vectors), len(self.directions)
        unit = queries / np.linalg.norm(queries, axis=1)[:, None]
        centres = (np.column_stack([unit, np.zeros(len(unit))]) @ self.directions).T
        wanted, least = min(n, int(k + LEAST_SHARE * n)), COLLISIONS * m
        counts = np.zeros((len(queries), n), np.int32)
        found: list = [None] * len(queries)
        low = high = np.stack([np.searchsorted(a, c) for a, c in zip(self.sorted, centres)])
        half, left = HALF_WIDTH / np.sqrt(m), np.arange(len(queries))
        while len(left):
            new_low = np.stack([np.searchsorted(a, c) for a, c in zip(self.sorted, centres[:, left] - half)])
            new_high = np.stack([np.searchsorted(a, c, "right") for a, c in zip(self.sorted, centres[:, left] + half)])
            for at, query in enumerate(left):
                # Only the new ends of the windows are counted.
                ends = zip(self.order, new_low[:, at].tolist(), low[:, at].tolist(), high[:, at].tolist(),
                           new_high[:, at].tolist())
                new = [part for rows, p, q, r, s in ends for part in (rows[p:q], rows[r:s])]
                counts[query] += np.bincount(np.concatenate(new), minlength=n)
                rows = np.flatnonzero(counts[query] >= least)
                if len(rows) >= wanted:
                    found[query] = rows
            still = np.array([found[query] is None for query in left])
            left, low, high, half = left[still], new_low[:, still], new_high[:, still], half * WIDEN
        return found

    def best(self, rows: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of some rows, and their inner products with the query."""
        scores = self.vectors[rows] @ query
        # All ties with the last score stay; the smaller id decides among them later.
        if len(rows) > k:
            keep = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[keep], scores[keep]
        return rows, scores


def _pack(group: pd.DataFrame) -> dict:
    return {"ids": group.id.to_numpy(np.int64).tobytes(), "vectors": matrix(group.v).tobytes()}


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors with the largest inner product for each query.

    A query's own id is no result for it. Ties go to the smaller id, and ids that occur
    twice count as two vectors. Vectors or queries that are null, zero or not finite
    throughout, or that have no id, take no part; lengths must agree to be compared.
    """
    def side(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
                .filter(F.col("id").isNotNull() & usable("v"))
                .select("id", F.col("v").cast("array<double>").alias("v"), F.size("v").alias("width")))

    def blocks(df: DataFrame, rows: int, name: str) -> DataFrame:
        n = max(1, -(-df.count() // rows))
        dealt = df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
        return packed(dealt, ["width", name], _pack, "ids binary, vectors binary")

    all_rows, asked = side(vectors), side(queries)
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    longest = float(np.sqrt(all_rows.agg(F.max(square)).first()[0] or 1.0)) * (1 + 1e-12)
    data = stored(blocks(all_rows, BLOCK_ROWS, "block"), "vector-blocks")
    wanted = stored(blocks(asked, QUERY_ROWS, "chunk"), "query-blocks").select(
        "width", "chunk", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            ids, query_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
            index = CollisionIndex(np.frombuffer(row.vectors).reshape(len(ids), -1), longest)
            queries = np.frombuffer(row.query_vectors).reshape(len(query_ids), -1)
            # One id may stand for several vectors; none of them is a result for itself.
            own = int(np.unique(ids, return_counts=True)[1].max())
            found = []
            for at in range(0, len(queries), TOGETHER):
                some = queries[at:at + TOGETHER]
                for query_id, query, rows in zip(query_ids[at:], some, index.candidates(some, k + own)):
                    found.append(index.best(rows[ids[rows] != query_id], query, k))
            yield pd.DataFrame({"query_id": np.repeat(query_ids, [len(r) for r, _ in found]),
                                "id": ids[np.concatenate([r for r, _ in found])],
                                "score": np.concatenate([s for _, s in found])})

    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = data.join(wanted, "width").repartition(n, "block", "chunk")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.select("ids", "vectors", "query_ids", "query_vectors")
            .mapInPandas(search, "query_id long, id long, score double")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one."""
    rows = read_table(spark, folder, "embeddings")
    found = nearest(rows, rows.filter(F.col("vec_id") % 20 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
