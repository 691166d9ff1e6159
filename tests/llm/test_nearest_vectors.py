"""Approximate neighbours: recall and exact scores against all inner products."""

from __future__ import annotations

import os

import numpy as np

from sparkcell.llm import nearest_vectors
from sparkcell.llm.nearest_vectors import nearest, nearest_report


def best(ids, vectors, i, k):
    scores = vectors @ vectors[ids.index(i)]
    ranked = sorted((-s, j) for s, j in zip(scores, ids) if j != i)
    return {j: -s for s, j in ranked[:k]}


def test_recall_on_whole_table(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    rows = spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = [r[0] for r in rows], np.array([r[1] for r in rows], float)
    found = {}
    for row in nearest_report(spark, path).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row)
    assert found.keys() == {i for i in ids if i % 20 == 0}
    recall = []
    for query, got in found.items():
        assert [r["rank"] for r in got] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in got] == sorted((-r.score, r.vec_id) for r in got)
        want = best(ids, vectors, query, 20)
        recall.append(len(want.keys() & {r.vec_id for r in got}) / 20)
        assert all(np.isclose(r.score, vectors[ids.index(r.vec_id)] @ vectors[ids.index(query)]) for r in got[:3])
    assert np.mean(recall) >= 0.9


def test_vectors_of_any_length_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)) * rng.lognormal(size=(300, 1))
    vectors[10:14] = vectors[10]
    odd = [(1000, None), (1001, [0.0] * 6), (1002, [float("nan")] * 6), (None, [1.0] * 6), (1003, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for row in nearest(df, df.filter("vec_id % 10 = 0 OR vec_id > 999"), k=5).collect():
        got.setdefault(row.query_id, set()).add(row.id)
    assert got.keys() == set(range(0, 300, 10))
    assert np.mean([len(best(list(range(300)), vectors, i, 5).keys() & found) / 5 for i, found in got.items()]) >= 0.9
    few = df.filter("vec_id < 4")
    assert nearest(few, few, k=5).count() == 12
    assert nearest(few.limit(0), few.limit(0)).count() == 0
