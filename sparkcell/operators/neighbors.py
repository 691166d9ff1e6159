"""k-nearest-neighbour search over dense embeddings.

Exact search compares blocks of points pairwise: every point is sent to one
(query block, candidate block) group per block, each group keeps only its local
top k, and a window per source merges the local lists. Nothing emits all pairs.

Approximate search (for inputs too large for the exact quadratic work) deals the
points out to cells around sampled pivots. The neighbours within its own cell
bound how far a point has to look; it then visits the nearest cells that can hold
anything closer, and only neighbours within the bound leave a cell. Work and
shuffled data grow in proportion to the number of points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkcell.functions.lineage import cut_lineage
from sparkcell.session import ensure_package

DEFAULT_K = 15
EXACT_LIMIT = 8192        # exact search below this many points
TILE_ROWS = 512           # queries in one NumPy distance tile
TILE_NUMBERS = 1 << 20    # numbers in one tile (4 MB)
BLOCK_NUMBERS = 1 << 22   # numbers in one block of the exact search (32 MB), whatever the vectors' width
BLOCK_ROWS = 4096         # an exact search has no more blocks than this many points a block give
CELL_ROWS = 2048          # mean points per cell in the approximate search
PROBES = 32               # cells that a point visits at most
ARROW_ROWS = 10_000       # rows in one batch handed back to Spark
EDGE_SCHEMA = "src long, dst long, distance double"


def effective_k(k: int, n: int) -> int:
    """k counts the point itself; when k > n it becomes 1 + floor(n / 2)."""
    return 1 + n // 2 if k > n else k


def euclidean(a: F.Column, b: F.Column) -> F.Column:
    """sqrt(sum((a - b)^2)) over two equal-length arrays, JVM-side."""
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def _distances(a: np.ndarray, b: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Euclidean distances of the pairs (a[rows], b[cols])."""
    step = max(1, TILE_NUMBERS // max(1, a.shape[1]))
    parts = [np.zeros(0)]
    for i in range(0, len(rows), step):
        diff = a[rows[i:i + step]] - b[cols[i:i + step]]
        parts.append(np.sqrt(np.einsum("ij,ij->i", diff, diff)))
    return np.concatenate(parts)


def _few_copies(ids: np.ndarray, vecs: np.ndarray, most: int) -> np.ndarray:
    """Places of the points, by id, with only the ``most`` smallest ids of each distinct vector."""
    order = np.argsort(ids, kind="stable")
    if not vecs.shape[1]:
        return order[:most]
    whole = np.ascontiguousarray(vecs[order] + 0.0).view(np.dtype((np.void, 8 * vecs.shape[1]))).ravel()
    _, first, group, counts = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    if counts.max() <= most:
        return order
    by_group = np.argsort(group, kind="stable")
    nth = np.empty(len(order), np.int64)
    nth[by_group] = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    return order[nth < most]


def _local_topk(q_ids, q_vecs, r_ids, r_vecs, m, skip_self=True, bound=None):
    """(src, dst, distance) of the ``m`` nearest candidates per query; with ``skip_self`` none of its own id.

    Ties go to the smaller dst. ``bound`` holds a distance per query beyond which nothing is
    wanted. A matrix product tells which pairs can be among the nearest, and only their
    distances are computed in full.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if len(r_ids) == 0 or len(q_ids) == 0 or m <= 0:
        return none
    keep = _few_copies(r_ids, r_vecs, m + 1)
    r_ids, r_vecs = r_ids[keep], r_vecs[keep]
    centre = r_vecs.mean(axis=0)
    scale = max(np.abs(r_vecs - centre).max(initial=0.0), np.abs(q_vecs - centre).max(initial=0.0)) or 1.0
    r_near = (r_vecs - centre) / scale
    r_sq = np.einsum("ij,ij->i", r_near, r_near)
    # One product gives |r|^2 - 2 q.r of every pair.
    r_side = np.ascontiguousarray(np.column_stack([-2.0 * r_near, r_sq]).astype(np.float32).T)
    rounding = 3e-7 * (r_vecs.shape[1] + 8)
    found = [none]
    for start in range(0, len(q_ids), TILE_ROWS):
        ids, vecs = q_ids[start:start + TILE_ROWS], q_vecs[start:start + TILE_ROWS]
        near = (vecs - centre) / scale
        sq = np.einsum("ij,ij->i", near, near)
        slack = rounding * (sq + r_sq.max())
        q_side = np.column_stack([near, np.ones(len(near))]).astype(np.float32)
        reach = np.full(len(ids), np.inf) if bound is None else bound[start:start + TILE_ROWS].copy()
        at, to, dist = none
        done, width, rank_at, fresh = 0, max(TILE_NUMBERS // TILE_ROWS, 4 * m), 0, []
        while done < len(r_ids):
            stop = min(done + width, len(r_ids))
            tile = q_side @ r_side[:, done:stop]
            if not done and bound is None and stop > m + 1:
                # The first m + 1 include m others than the point itself.
                first = np.partition(tile, m, axis=1)[:, m] + sq + slack
                reach = scale * np.sqrt(np.maximum(first, 0.0))
            most = ((reach / scale) ** 2 - sq + slack).astype(np.float32)
            i, j = np.divmod(np.flatnonzero(tile <= most[:, None]), stop - done)
            fresh.append((i, done + j))
            done = stop
            if done < min(rank_at, len(r_ids)):
                continue
            # The lists are ranked, and their reach drawn in, each time that twice as many candidates were seen.
            i, j = (np.concatenate(part) for part in zip(*fresh))
            if skip_self:
                other = ids[i] != r_ids[j]
                i, j = i[other], j[other]
            at, to = np.concatenate([at, i]), np.concatenate([to, j])
            dist = np.concatenate([dist, _distances(vecs, r_vecs, i, j)])
            order = np.lexsort((to, dist, at))      # candidates are in the order of their ids
            at, to, dist = at[order], to[order], dist[order]
            first = np.searchsorted(at, np.arange(len(ids)))
            full = np.flatnonzero(np.bincount(at, minlength=len(ids)) >= m)
            reach[full] = np.minimum(reach[full], dist[first[full] + m - 1])
            best = np.arange(len(at)) - first[at] < m
            at, to, dist = at[best], to[best], dist[best]
            rank_at, fresh = 2 * done, []
        found.append((ids[at], r_ids[to], dist))
    return tuple(np.concatenate(part) for part in zip(*found))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector; all have the same length."""
    parts = [part.flatten() for part in getattr(vectors, "chunks", [vectors]) if len(part)]
    if not parts:
        return np.zeros((0, 0))
    return pa.concat_arrays(parts).to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(vectors), -1)


def _nearest(queries: pa.Table, refs: pa.Table, m: int, skip_self: bool, reach: np.ndarray | None = None) -> pa.Table:
    found = _local_topk(queries["id"].to_numpy(), _matrix(queries["vector"]), refs["id"].to_numpy(),
                        _matrix(refs["vector"]), m, skip_self, reach)
    return pa.table(dict(zip(("src", "dst", "distance"), found)))


def _top_per_src(edges: DataFrame, m: int) -> DataFrame:
    w = Window.partitionBy("src").orderBy("distance", "dst")
    return (edges.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= m)
            .select("src", "rank", "dst", "distance"))


def knn_exact(points: DataFrame, k: int = DEFAULT_K, n_points: int | None = None,
              block_rows: int | None = None) -> DataFrame:
    """Exact neighbours: (src, rank, dst, distance), k - 1 rows per point.

    ``points`` holds (id long, vector array<double>). Ties go to the smaller
    dst; other points at distance 0 are kept; a point is never its own
    neighbour.
    """
    n = points.count() if n_points is None else n_points
    return _block_search(points, points, n, n, effective_k(k, n) - 1, block_rows, skip_self=True)


def nearest_known(queries: DataFrame, known: DataFrame, k: int = DEFAULT_K,
                  block_rows: int | None = None) -> DataFrame:
    """The ``k`` nearest ``known`` points of each query, exactly: (src, rank, dst, distance).

    Both tables hold (id long, vector array<double>) with ids of their own. Ties go to the
    smaller dst. With fewer than ``k`` known points each query gets all of them.
    """
    return _block_search(queries, known, queries.count(), known.count(), k, block_rows, skip_self=False)


def _block_search(queries: DataFrame, refs: DataFrame, n_queries: int, n_refs: int, m: int,
                  block_rows: int | None, skip_self: bool) -> DataFrame:
    """The best ``m`` of ``refs`` per query, each block of queries meeting each block of ``refs`` in a group.

    Without ``block_rows`` blocks are as large as memory and an even spread over the cores allow,
    since each point is sent to as many groups as the other side has blocks.
    """
    spark = queries.sparkSession
    ensure_package(spark)
    parallel = spark.sparkContext.defaultParallelism
    width = refs.select(F.size("vector")).first() if block_rows is None else None
    largest = BLOCK_NUMBERS // max(1, width[0]) if width else block_rows or BLOCK_ROWS

    def blocks(n: int) -> int:
        spread = min(math.ceil(n / BLOCK_ROWS), math.ceil(math.sqrt(4 * parallel))) if block_rows is None else 1
        return max(1, math.ceil(n / largest), spread)

    query_blocks, ref_blocks = blocks(n_queries), blocks(n_refs)

    def numbers(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))

    def block(n: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def pair(q: pa.Table, r: pa.Table) -> pa.Table:
        return _nearest(q, r, m, skip_self)

    n_pairs = max(1, min(query_blocks * ref_blocks, 4 * parallel))
    # Aliases keep the two sides' columns apart where both come from one table.
    own = [F.col(c).alias(c) for c in ("id", "vector")]
    left = (queries.select(*own, block(query_blocks).alias("qb"), numbers(ref_blocks).alias("rb"))
            .repartition(n_pairs, "qb", "rb"))
    right = (refs.select(*own, numbers(query_blocks).alias("qb"), block(ref_blocks).alias("rb"))
             .repartition(n_pairs, "qb", "rb"))
    local = left.groupBy("qb", "rb").cogroup(right.groupBy("qb", "rb")).applyInArrow(pair, EDGE_SCHEMA)
    return _top_per_src(local, m)


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    centre = pivots.mean(axis=0)
    vectors, pivots = vectors - centre, pivots - centre
    sq = np.einsum("ij,ij->i", vectors, vectors)[:, None] + np.einsum("ij,ij->i", pivots, pivots)
    return np.sqrt(np.maximum(sq - 2.0 * (vectors @ pivots.T), 0.0))


def knn_approx(points: DataFrame, k: int = DEFAULT_K, seed: int = 0,
               n_points: int | None = None, chunk_rows: int = CELL_ROWS, probes: int = PROBES) -> DataFrame:
    """Seeded approximate neighbours: (src, rank, dst, distance), k - 1 per point.

    Cells hold ``chunk_rows`` points on average. Each point looks into the cells of the ``probes``
    nearest pivots, except those that can't hold a closer neighbour than it has in its own
    cell. Up to ``probes`` cells the result is exact.
    """
    n = points.count() if n_points is None else n_points
    k = effective_k(k, n)
    m = k - 1
    spark = points.sparkSession
    ensure_package(spark)
    probes = max(probes, k)
    sample = (points.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(max(1, n // max(chunk_rows, k)))
              .select("vector").toArrow())
    if not len(sample):
        return _block_search(points, points, n, n, m, None, skip_self=True)
    pivots = np.unique(_matrix(sample["vector"]), axis=0)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, TILE_NUMBERS // len(pivots))
        for batch in batches:
            for start in range(0, len(batch), rows):
                yield batch.slice(start, rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            dist = _pivot_distances(_matrix(batch["vector"]), pivots)
            cell = dist.argmin(axis=1)
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "vector": batch["vector"], "cell": cell,
                                              "off": dist[np.arange(len(cell)), cell]})

    placed = cut_lineage(points.select("id", "vector")
                         .mapInArrow(place, "id long, vector array<double>, cell long, off double"))
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("off").alias("radius")).toArrow()
    size, radius = np.zeros(len(pivots), np.int64), np.full(len(pivots), -np.inf)
    size[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    radius[cells["cell"].to_numpy()] = cells["radius"].to_numpy()
    # Each part of a large cell's visitors is a group of its own, so that no task gets them all.
    parts = np.maximum(1, -(-size // (4 * max(chunk_rows, k))))
    n_tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def part(ids: np.ndarray, cell: np.ndarray) -> np.ndarray:
        mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        return mixed.astype(np.int64) % parts[cell]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch["cell"].to_numpy()
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "vector": batch["vector"], "cell": cell,
                                              "part": part(batch["id"].to_numpy(), cell)})

    def bounded(group: pa.Table) -> pa.Table:
        """The distance within which each point has m others in its own part of its cell."""
        ids, vectors = group["id"].to_numpy(), _matrix(group["vector"])
        dist = _local_topk(ids, vectors, ids, vectors, m)[2]
        reach = dist.reshape(len(ids), m)[:, -1] if m and len(dist) == m * len(ids) else np.full(len(ids), np.inf)
        return group.select(["id", "vector"]).append_column("reach", pa.array(reach))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            dist, reach = _pivot_distances(_matrix(batch["vector"]), pivots), batch["reach"].to_numpy()
            if len(pivots) > k:             # pivots are points too: k of them include m others
                reach = np.minimum(reach, np.partition(dist, k - 1, axis=1)[:, k - 1] * (1 + 1e-6) + 1e-6)
            near = np.argsort(dist, axis=1, kind="stable")[:, :probes]
            row, rank = np.nonzero((np.take_along_axis(dist, near, 1) - radius[near]) * (1 - 1e-6) - 1e-6 <= reach[:, None])
            cell, ids = near[row, rank], batch["id"].to_numpy()[row]
            for at in range(0, len(row), ARROW_ROWS):
                rows = slice(at, at + ARROW_ROWS)
                yield pa.RecordBatch.from_pydict({
                    "id": ids[rows], "vector": batch["vector"].take(pa.array(row[rows])), "reach": reach[row[rows]],
                    "cell": cell[rows], "part": part(ids[rows], cell[rows])})

    def search(visitors: pa.Table, members: pa.Table) -> pa.Table:
        return _nearest(visitors, members, m, True, visitors["reach"].to_numpy())

    where = "cell long, part long"
    own = placed.mapInArrow(split, f"id long, vector array<double>, {where}").repartition(n_tasks, "cell", "part")
    visitors = (own.groupBy("cell", "part").applyInArrow(bounded, "id long, vector array<double>, reach double")
                .mapInArrow(visit, f"id long, vector array<double>, reach double, {where}")
                .repartition(n_tasks, "cell", "part"))
    copies = F.element_at(F.lit(parts.tolist()), (F.col("cell") + 1).cast("int")) - 1
    members = (placed.select("id", "vector", "cell", F.explode(F.sequence(F.lit(0).cast("long"), copies)).alias("part"))
               .repartition(n_tasks, "cell", "part"))
    found = visitors.groupBy("cell", "part").cogroup(members.groupBy("cell", "part")).applyInArrow(search, EDGE_SCHEMA)
    return cut_lineage(_top_per_src(found, m))


def knn(points: DataFrame, k: int = DEFAULT_K, seed: int = 0,
        exact_limit: int = EXACT_LIMIT) -> DataFrame:
    """Exact neighbours below ``exact_limit`` points, approximate from there."""
    n = points.count()
    if n < exact_limit:
        return knn_exact(points, k, n_points=n)
    return knn_approx(points, k, seed, n_points=n)


def knn_recall(approx: DataFrame, exact: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Per point: how many exact neighbours the approximate lists contain."""
    found = (exact.select("src", "dst").join(approx.select("src", "dst").hint("merge"),
                                             ["src", "dst"])
             .groupBy("src").agg(F.count(F.lit(1)).alias("found")))
    per_src = exact.groupBy("src").agg(F.count(F.lit(1)).alias("m"))
    return (points.select(F.col("id").alias("src")).join(per_src, "src", "left")
            .join(found, "src", "left")
            .select(F.col("src").alias("cell_idx"),
                    F.coalesce(F.col("found"), F.lit(0)).cast("long").alias("found"),
                    (F.coalesce(F.col("found"), F.lit(0)) / F.lit(float(k - 1))).alias("recall")))
