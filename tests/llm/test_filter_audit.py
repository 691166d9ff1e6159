"""The filter audit against a plain version that runs every order."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from itertools import permutations
from random import Random

from sparkcell.llm.filter_audit import (difference, filter_audit_report, filter_failures, interaction_audit, n_common,
                                        posting_lists, union)

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def brute(docs, labels):
    """{(part, order, step): counts} for (id, source, text) rows and {id: (quality, toxic)}."""
    first = {}
    for i, _, text in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, source, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {f for f, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and text in first and first[text] < i}.items() if bad}
        parts[source or ""].append((fails, *labels.get(i, (None, None))))
    out = {}
    for part, rows in parts.items():
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                    sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def collected(audit):
    rows = audit.collect()
    out = {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in rows}
    assert len(out) == len(rows)
    return out


def test_merges_match_sets():
    random = Random(5)
    for size in (0, 1, 5, 300):
        lists = [sorted(random.sample(range(400), min(size, 400) * k // 3)) for k in range(4)]
        assert union(lists) == sorted(set().union(*lists))
        for a in lists:
            for b in lists:
                assert difference(a, b) == sorted(set(a) - set(b))
                assert n_common(a, b) == len(set(a) & set(b))


def test_small_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(250))
    rows = [(1, "a", long), (2, "a", long), (3, None, long), (4, "", None), (5, "b", ""), (6, "b", " \n\t"),
            (7, "a", "word " * 300), (8, "a", "word " * 300 + "#"), (9, "a", "ÀÉ" * 60 + "ABC"), (None, "a", long),
            (7, "a", "word " * 300), (10, "a", long + " * " + long), (11, "c", "A" * 10)]
    labels = [(1, 1, 0), (2, 1, 0), (7, 0, 1), (8, None, 1), (11, 1, 1), (11, 1, 1), (None, 1, 1), (99, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, source string, text string, part string, A int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = collected(interaction_audit(posting_lists(filter_failures(docs, marks))))
    assert got == brute(rows, {i: (q, t) for i, q, t in labels if i is not None})
    assert interaction_audit(posting_lists(filter_failures(docs.limit(0), marks))).count() == 0


def test_whole_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "source", "text").collect()
        labels = defaultdict(lambda: (0, 0))
        for r in spark.read.parquet(f"{path}/labels.parquet").collect():
            q, t = labels[r.doc_id]
            labels[r.doc_id] = max(q, int(r.quality == 1)), max(t, int(r.toxic == 1))
        assert collected(filter_audit_report(spark, path)) == brute([tuple(r) for r in docs], labels)
