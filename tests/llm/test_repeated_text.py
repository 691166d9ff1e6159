"""Repeated text against a plain version that counts every window."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from random import Random

import numpy as np
import pytest

from sparkcell.llm import repeated_text
from sparkcell.llm.repeated_text import common_prefixes, repeated_text_report, suffix_order, without_repeats


def brute(texts, span):
    """[(kept, removed, stretches)] for texts as bytes."""
    seen = Counter(text[i:i + span] for text in texts for i in range(len(text) - span + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text) + 2, np.int64)
        for i in range(len(text) - span + 1):
            if seen[text[i:i + span]] > 1:
                gone[i] += 1
                gone[i + span] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((kept, len(text) - len(kept), int(((~np.append(False, gone[:-1])) & gone).sum())))
    return out


def test_suffix_order():
    random = Random(2)
    for alphabet in (b"ab", b"a", bytes(range(256)), b"abc\xff\x00"):
        data = bytes(random.choice(alphabet) for _ in range(700)) + b"abcabcabc" * 20
        wanted = np.zeros(len(data), bool)
        wanted[:600:3] = True
        order = suffix_order(np.frombuffer(data, np.uint8), wanted, 50)
        windows = [data[i:i + 50] for i in order]
        assert sorted(order) == list(range(0, 600, 3)) and windows == sorted(windows)
        shared = common_prefixes(np.frombuffer(data, np.uint8), order, 50)
        assert [len(os.path.commonprefix([a, b])) for a, b in zip(windows, windows[1:])] == shared.tolist()


@pytest.mark.parametrize("crowd", [4000, 2])
def test_small_odd_rows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    monkeypatch.setattr(repeated_text, "ARRAY_BYTES", 3000)
    random = Random(9)
    def prose(n):
        return "".join(random.choice("abcdefgh é\n") for _ in range(n))
    common, other = prose(150), prose(90)
    rows = [(i, prose(random.randrange(60)) + common + prose(random.randrange(60))) for i in range(12)]
    rows += [(20, other + prose(30) + other), (21, None), (22, ""), (23, "-" * 500), (24, "ab" * 200 + prose(50)),
             (25, prose(5000)), (26, other[:39]), (27, common[:70]), (None, prose(300)), rows[3], (None, other),
             (28, common[:60] + other[:60]), (29, "x" * 40), (30, "y" * 41)]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, start string")
    got = sorted((r.row.doc_id or -1, bytes(r.kept), r.n_removed, r.n_spans)
                 for r in without_repeats(docs, span=40).collect())
    want = brute([(t or "").encode() for _, t in rows], 40)
    assert got == sorted((i or -1, *w) for (i, _), w in zip(rows, want))
    assert without_repeats(docs.limit(0), span=40).count() == 0


def test_whole_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
        texts = [(r.text or "").encode() for r in docs]
        want = sorted((r.doc_id, len(t), n, s, hashlib.sha256(k).hexdigest())
                      for r, t, (k, n, s) in zip(docs, texts, brute(texts, 400)))
        assert sorted(map(tuple, repeated_text_report(spark, path).collect())) == want
