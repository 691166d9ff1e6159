"""Vector codes against plain rounds that compare every vector with every entry."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np

from sparkcell.llm.vector_codes import CoverTree, squared_distances, vector_code_report


def brute(rows):
    """{vec_id: (code, error, label error)} and the codebooks' digest for (id, vector, label) rows."""
    rows = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    rows.sort(key=lambda r: (r[0], list(r[1])))
    points = np.floor(1024 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)
    codes, books = [], []
    errors = np.zeros(len(rows), np.int64)
    for part in np.split(points, 4, axis=1):
        book = part[:256].copy()
        for step in range(5):
            away = ((part[:, None, :] - book[None]) ** 2).sum(2)
            own = away.argmin(1)
            if step < 4:
                for entry in set(own):
                    book[entry] = part[own == entry].sum(0) // (own == entry).sum()
        codes.append(own)
        books.append(book)
        errors += away.min(1)
    by_label = defaultdict(int)
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return sorted((r[0], "".join(f"{c:02x}" for c in code), int(e), int(by_label[r[2]]), digest)
                  for r, code, e in zip(rows, zip(*codes), errors))


def test_tree_assigns_like_full_comparison():
    random = np.random.default_rng(3)
    centres = random.integers(-500, 500, (30, 5))
    points = np.floor(np.repeat(centres, 50, axis=0) + random.normal(0, 3, (1500, 5)))
    entries = np.floor(np.vstack([centres[:20] + 1, centres[:3] + 1, random.normal(0, 300, (9, 5))]))
    tree = CoverTree.over(points)
    assert (tree.points == points[tree.order]).all()
    whole, rows, found = tree.assigned(entries)
    got = np.full(len(points), -1)
    for start, end, code in whole:
        got[start:end] = code
    got[rows] = found
    assert (got == squared_distances(tree.points, entries).argmin(1)).all()
    assert len(rows) < len(points) / 2


def test_small_odd_rows(spark, tmp_path):
    random = np.random.default_rng(7)
    rows = [(i, [float(x) for x in random.normal(0, 1, 8)], i % 3 if i % 5 else None) for i in range(2, 600)]
    rows += [(1, None, 1), (700, [1.0, None] * 4, 1), (701, [float("nan")] * 8, 1), (702, [float("inf")] * 8, None),
             (703, [0.0] * 8, 2), (704, [0.0] * 8, 2), rows[3], rows[3]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    table.write.parquet(f"{tmp_path}/many/embeddings.parquet")
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], k) for i, v, k in rows]
    assert sorted(map(tuple, vector_code_report(spark, f"{tmp_path}/many").collect())) == brute(exact)
    table.filter("vec_id < 9").write.parquet(f"{tmp_path}/few/embeddings.parquet")
    few = [r for r in exact if r[0] < 9]
    assert sorted(map(tuple, vector_code_report(spark, f"{tmp_path}/few").collect())) == brute(few)
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert vector_code_report(spark, f"{tmp_path}/none").collect() == []


def test_whole_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet")
                .select("vec_id", "embedding", "label").collect()]
        assert sorted(map(tuple, vector_code_report(spark, path).collect())) == brute(rows)
