"""Source mixing: targets against a plain-Python version, taken words against targets."""

from __future__ import annotations

import os
import re

import pytest

from sparkcell.llm.mixing import mixed, mixing_report, repeated


def targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        out = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        more = {s for s in names if out[s] > most * sizes[s]}
        if not more:
            return out
        full |= more


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "source", "text").collect()
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs}
    total = {}
    for r in docs:
        total[r.source] = total.get(r.source, 0) + size[r.doc_id]
    want = targets(total)
    source = {r.doc_id: r.source for r in docs}
    rows = mixing_report(spark, path).collect()
    assert len(rows) == len(docs)
    taken = dict.fromkeys(total, 0)
    for r in rows:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], total[s])
        assert r.target == pytest.approx(want[s])
        assert r.taken in {k * r.size for k in range(4)}
        taken[s] += r.taken
    for s, words in taken.items():
        assert abs(words - want[s]) <= max(n for i, n in size.items() if source[i] == s)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing_report(spark, path).collect()))


def test_odd_rows_and_clashing_names(spark):
    rows = [(1, "a", "x y z", 1), (1, "a", "x y z", 2), (2, None, "q", 3), (3, "b", None, 4), (None, "c", "w " * 50, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    out = mixed(docs)
    got = {r.row["size"]: r for r in out.collect()}
    assert {k: r["size"] for k, r in got.items()} == {1: 3, 2: 3, 3: 1, 4: 0, 5: 50}
    assert got[4].target == 0
    again = repeated(out)
    assert again.columns == docs.columns
    assert again.count() == sum(r.times for r in got.values())
    assert mixed(docs.limit(0)).count() == 0
