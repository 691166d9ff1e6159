"""Near duplicates against comparing all pairs."""

from __future__ import annotations

import os
import random
import re

import pytest

from sparkcell.llm import ngram_join
from sparkcell.llm.ngram_join import near_duplicate_report, near_duplicates, one_of_each


def brute(rows):
    sets = {}
    for i, text in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, found in sets.items():
        for shingle in found:
            holders.setdefault(shingle, []).append(i)
    for a, b in {(a, b) for found in holders.values() for a in found for b in found if a < b}:
        both = len(sets[a] & sets[b])
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


def result(docs):
    return {r[0]: (r[1], r[2]) for r in docs.collect()}


def test_groups_of_near_copies(spark):
    rng = random.Random(7)
    words = [f"w{k}" for k in range(3000)]
    rows = []
    for group in range(12):
        text = rng.choices(words, k=rng.choice([6, 30, 80, 150]))
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(text)
            for _ in range(rng.randrange(0, 1 + len(text) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) * 3 + 1, " ".join(copy[rng.randrange(0, 3):])))
    rows += [(1000 + k, t) for k, t in enumerate(["", None, "one two", "ONE\ttwo", "one two three", " \n"])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, key int, size int")
    want = brute(rows)
    assert result(near_duplicates(docs)) == want
    kept = one_of_each(docs.unionByName(docs.limit(40)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, first) in want.items() if i == first)


def test_long_lists_in_blocks(spark, monkeypatch):
    """One large group whose texts differ by more or less than the threshold."""
    monkeypatch.setattr(ngram_join, "LONG_LIST", 20)
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 30)
    rng = random.Random(2)
    text = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(150):
        copy = list(text)
        for _ in range(rng.randrange(0, 9)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(copy)))
    want = brute(rows)
    assert 1 < len({component for _, component in want.values()}) < 150
    assert result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == want


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "x"), (1, "x")],
                                 "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 1, 1)]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd"])
def test_whole_table(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    assert result(near_duplicate_report(spark, path)) == brute([tuple(r) for r in docs])
