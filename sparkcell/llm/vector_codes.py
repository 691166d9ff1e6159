"""Compressing vectors to one byte per part: a codebook per part, learned by Lloyd's rounds.

Components become integers and each vector is cut into equal parts. A part's code is
the nearest entry of its codebook. Each round assigns all parts and moves every entry to
the mean of its own; the driver holds only the codebooks.

Vectors are packed into blocks once, each with a cover tree per part: nested balls of
halving radius over one order of the rows, with cumulative sums in that order. A round
walks the trees. By the triangle inequality a ball much nearer to one entry than to any
other belongs to it as a whole, and its sum is a difference of two cumulative sums. Only
the rows of balls that stay ambiguous down to the leaves are compared one by one. All
sums are of whole numbers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkcell.llm.skew import join_per_key
from sparkcell.llm.tables import read_table, stored

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
BLOCK_ROWS, LEAF_ROWS = 4096, 24
SUMS_SCHEMA = "part int, entry int, n long, sums array<long>"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(1024 x) of every component. Sums are exact for components up to about a million."""
    return np.floor(SCALE * vectors.astype(np.float64))


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact for whole numbers of that size."""
    return (points ** 2).sum(1)[:, None] - 2 * points @ entries.T + (entries ** 2).sum(1)


class CoverTree:
    """Nodes over the rows ``start[i] .. end[i] - 1`` of ``points``, each within ``radius`` of its first row.

    The children of a node are ``child[i] .. child[i] + children[i] - 1``; ``order`` has
    the rows' places before they were put in the tree's order.
    """

    FIELDS = ("points", "order", "start", "end", "radius", "child", "children")

    def __init__(self, *fields: np.ndarray):
        self.points, self.order, self.start, self.end, self.radius, self.child, self.children = fields
        self.sums = np.zeros((len(self.points) + 1, self.points.shape[1]))
        np.cumsum(self.points, axis=0, out=self.sums[1:])

    @classmethod
    def over(cls, points: np.ndarray) -> CoverTree:
        """Split balls level by level into balls of half the reach, until they are small or all rows are equal."""
        order, nodes, at = np.arange(len(points)), [(0, len(points))], 0
        reach, radius, child, children = [np.inf], [], [], []
        while at < len(nodes):
            start, end = nodes[at]
            own = points[order[start:end]]
            away = np.sqrt(((own - own[0]) ** 2).sum(1))
            radius.append(away.max())
            child.append(len(nodes))
            half = min(reach[at], radius[at]) / 2
            left, groups = np.arange(end - start), []
            if radius[at] == 0 or end - start <= LEAF_ROWS:
                left = left[:0]
            while len(left):
                inside = ((own[left] - own[left[0]]) ** 2).sum(1) <= half ** 2
                groups.append(left[inside])
                left = left[~inside]
            if groups:
                order[start:end] = order[start:end][np.concatenate(groups)]
            for group in groups:
                nodes.append((start, start + len(group)))
                reach.append(half)
                start += len(group)
            children.append(len(groups))
            at += 1
        start, end = np.array(nodes).T
        return cls(points[order], order, start, end, np.array(radius), np.array(child), np.array(children))

    def assigned(self, entries: np.ndarray) -> tuple[list[tuple[int, int, int]], np.ndarray, np.ndarray]:
        """(start, end, entry) of the balls assigned as a whole; the rows compared one by one, and their entries."""
        whole, single, level = [], [], np.array([0])
        while len(level):
            near = squared_distances(self.points[self.start[level]], entries)
            best = near.argmin(1)
            first = np.sqrt(np.maximum(near[np.arange(len(level)), best], 0))
            near[np.arange(len(level)), best] = np.inf
            second = np.sqrt(np.maximum(near.min(1), 0))
            # The slack covers the rounding of square roots.
            clear = (first + 2 * self.radius[level]) * (1 + 1e-9) < second
            clear |= self.radius[level] == 0
            whole += zip(self.start[level[clear]], self.end[level[clear]], best[clear])
            level = level[~clear]
            leaf = self.children[level] == 0
            single += [np.arange(s, e) for s, e in zip(self.start[level[leaf]], self.end[level[leaf]])]
            level = np.concatenate([np.arange(c, c + n) for c, n in
                                    zip(self.child[level[~leaf]], self.children[level[~leaf]])] or [level[:0]])
        rows = np.concatenate(single or [level])
        return whole, rows, squared_distances(self.points[rows], entries).argmin(1)


def _packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its rows without their vectors, and a tree for each part."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(at, BLOCK_ROWS)
            vectors = block.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, -1)
            out = io.BytesIO()
            np.savez(out, **{f"{name}{part}": getattr(tree, name) for part, tree in enumerate(
                map(CoverTree.over, np.split(whole_numbers(vectors), PARTS, axis=1))) for name in CoverTree.FIELDS})
            rows = pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column("row"))
            yield pa.RecordBatch.from_arrays([rows, pa.array([out.getvalue()])], ["rows", "trees"])


def _trees(packed: bytes) -> list[CoverTree]:
    with np.load(io.BytesIO(packed)) as fields:
        return [CoverTree(*(fields[f"{name}{part}"] for name in CoverTree.FIELDS)) for part in range(PARTS)]


def _entry_sums(codebooks: list[np.ndarray]):
    """A pass over blocks that sums and counts what each entry of each codebook gets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((PARTS, *codebooks[0].shape)), np.zeros((PARTS, len(codebooks[0])), np.int64)
        for batch in batches:
            for packed in batch.column("trees"):
                for part, tree in enumerate(_trees(packed.as_py())):
                    whole, rows, codes = tree.assigned(codebooks[part])
                    for start, end, code in whole:
                        sums[part, code] += tree.sums[end] - tree.sums[start]
                        counts[part, code] += end - start
                    np.add.at(sums[part], codes, tree.points[rows])
                    counts[part] += np.bincount(codes, minlength=len(codebooks[part]))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry].astype(np.int64)), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])
    return run


def _row_codes(codebooks: list[np.ndarray]):
    """A last pass over blocks that gives each row its codes and squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, packed in zip(batch.column("rows"), batch.column("trees")):
                codes = np.zeros((len(rows), PARTS), np.uint8)
                errors = np.zeros(len(rows))
                for part, tree in enumerate(_trees(packed.as_py())):
                    whole, single, found = tree.assigned(codebooks[part])
                    own = np.zeros(len(rows), np.int64)
                    for start, end, code in whole:
                        own[start:end] = code
                    own[single] = found
                    codes[tree.order, part] = own
                    errors[tree.order] += ((tree.points - codebooks[part][own]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [rows.values, pa.array([c.tobytes() for c in codes]), pa.array(errors.astype(np.int64))],
                    ["row", "code", "error"])
    return run


def whole_vector(column: str) -> Column:
    """True for vectors that can be cut into parts and have only finite components."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(column) > 0) & (F.size(column) % PARTS == 0), F.lit(False))


def vector_codes(vectors: DataFrame, id_col: str, vector_col: str,
                 keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[np.ndarray]]:
    """(row, code, error) for every usable vector, and the codebooks.

    ``row`` is a struct of the id and the columns of ``keep``; ``code`` has one byte per
    part, and ``error`` is the squared distance in whole numbers. Codebooks start as the
    vectors with the smallest ids (equal ids by content), so fewer vectors make smaller
    codebooks; rows without an id come last. Vectors that are null, hold null or non-finite
    components, or differ in width from the one with the smallest id are left out, and so are
    widths that can't be cut evenly. Repeated rows count as often as they occur.
    """
    spark = vectors.sparkSession
    rows = (vectors.filter(whole_vector(vector_col))
            .select(F.struct(id_col, *keep).alias("row"), F.col(vector_col).cast("array<double>").alias("vector")))
    first = rows.orderBy(F.col(f"row.`{id_col}`").asc_nulls_last(), "vector").limit(1).collect()
    row_type = rows.schema["row"].dataType
    out_schema = T.StructType([T.StructField("row", row_type), T.StructField("code", T.BinaryType()),
                               T.StructField("error", T.LongType())])
    if not first:
        return spark.createDataFrame([], out_schema), []
    width = len(first[0].vector)
    rows = rows.filter(F.size("vector") == width)
    seeds = rows.orderBy(F.col(f"row.`{id_col}`").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    codebooks = np.split(whole_numbers(np.array([r.vector for r in seeds])), PARTS, axis=1)
    block_schema = T.StructType([T.StructField("rows", T.ArrayType(row_type)), T.StructField("trees", T.BinaryType())])
    blocks = stored(rows.mapInArrow(_packed_blocks, block_schema), "vector-blocks")
    sums = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width // PARTS)]
    for _ in range(ROUNDS):
        parts = blocks.select("trees").mapInArrow(_entry_sums(codebooks), SUMS_SCHEMA)
        codebooks = [book.copy() for book in codebooks]
        for part, entry, n, *total in parts.groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
            codebooks[part][entry] = [s // n for s in total]
    return blocks.mapInArrow(_row_codes(codebooks), out_schema), codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    return hashlib.sha256(",".join(str(int(x)) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its code in hexadecimal, its error, that of all vectors with its label, and the codebooks' digest."""
    vectors = read_table(spark, folder, "embeddings")
    codes, codebooks = vector_codes(vectors, "vec_id", "embedding", keep=("label",))
    codes = stored(codes.select("row.vec_id", F.col("row.label").isNull().alias("unlabelled"),
                                F.coalesce("row.label", F.lit(0)).alias("label"),
                                F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    labels = (codes.groupBy("unlabelled", "label")
              .agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("vectors")))
    return (join_per_key(codes, labels, ["unlabelled", "label"], "vectors", "vec_id")
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
