"""Secret scans: patterns against plain regular expressions, and formats on held-out examples."""

from __future__ import annotations

import hashlib
import os
import re

import pyarrow as pa

from sparkcell.llm.secrets import (MARGIN, find_spans, labelled_strings, learn_formats, pattern_spans, secret_report,
                                   with_secrets)

KINDS = ("assign", "access", "hex")


def either_case(word):
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


NAMES = "|".join(map(either_case, ("password", "passwd", "secret", "token", "api_?key")))
ASSIGN = re.compile(rf"""({NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def brute(text):
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def test_patterns_on_odd_texts():
    # Made up for the test.
    for text in ['Password = "abcdef" token==abc TOKEN: x api-key=123456 apikey=\'a.b/c=\'', "AKIA" * 9 + " AKIA12",
                 "f" * 24 + "g" + "0" * 23 + " " + "a1" * 40, "ſecret=abcdefg toKen=abcdefg",
                 "secret" + " " * 2000 + "=" + "x" * 2000, "tokentoken=token=abcdef", ""]:
        assert pattern_spans(text) == brute(text)


def test_formats_on_unseen_examples():
    formats = learn_formats(labelled_strings())
    unseen = labelled_strings(n=20, seed=99)
    guesses = formats.scores([s for s, _ in unseen]) > MARGIN
    right = [guess == label for guess, (_, label) in zip(guesses, unseen)]
    assert sum(right) >= 0.95 * len(right)
    # Made up for the test.
    text = "see Xk29dPq8LmZ4vT7wRb3NcY6s in internationalization/of_many_long_words_here"
    (base, more), = find_spans(pa.array([text]), formats)
    assert (base, more) == ([], [("format", 4, 28)])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "token=abcdef", "a"), (1, "token=abcdef", "a"), (2, None, "b"), (None, "", "c")],
                                 "doc_id long, text string, found string")
    rows = with_secrets(docs).collect()
    assert sorted((r.row.found, r.found.spans) for r in rows) == [("a", "assign:0:12")] * 2 + [("b", ""), ("c", "")]
    assert with_secrets(docs.limit(0)).count() == 0


def test_whole_table(spark, data_root):
    path = os.path.join(data_root, "odd")
    texts = dict(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect())
    for row in secret_report(spark, path).collect():
        spans = brute(texts[row.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for k, *_ in spans) for kind in KINDS]
        assert set(joined.split(",")) - {""} <= set(row.spans.split(","))
