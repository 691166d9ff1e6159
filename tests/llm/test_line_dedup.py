"""Line dedup against a plain-Python version."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

from sparkcell.llm.line_dedup import drop_shared_lines, line_dedup_report

STRIP = " \t\n\x0b\x0c\r"


def brute(rows):
    """{(id, text): (lines, dropped, kept)} for (id, text) rows."""
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(STRIP))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 10 and len(holders[key(x)]) > 1 and min(holders[key(x)]) != i)]
        out[i, text] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def test_small_odd_rows(spark):
    rows = [(3, "A shared line here\nown text of three"), (1, "\tA SHARED line here \r\nÉcole des mines\n\n"),
            (2, None), (4, ""), (5, "short\nshort"), (6, "short\n a shared LINE here"), (7, "école des mines"),
            (8, "a shared line here\na shared line here"), (9, "\n\n"), (10, " a shared line here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = {(r.row.doc_id, r.row.text): (r.n_lines, r.n_dropped, r.kept) for r in drop_shared_lines(docs).collect()}
    assert got == brute(rows)


def test_repeated_ids_and_empty_table(spark):
    rows = [(1, "first of two rows\nsecond line of it"), (1, "first of two rows"), (2, "x\nfirst of two rows")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.row.doc_id, r.row.text): (r.n_lines, r.n_dropped, r.kept) for r in drop_shared_lines(docs).collect()}
    assert got == brute(rows)
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_whole_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
        want = {i: (n, d, hashlib.sha256(k.encode()).hexdigest())
                for (i, _), (n, d, k) in brute([tuple(r) for r in docs]).items()}
        got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup_report(spark, path).collect()}
        assert got == want
