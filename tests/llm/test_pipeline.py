"""The whole pipeline on a table with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_take_effect(spark, data_root):
    path = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, path), name)
        kept.append(docs.count())
        assert docs.columns[:len(columns)] == columns
    toxic, lines, copies, mixed, encoded = kept[1:]
    assert kept[0] > toxic == lines > copies > 0
    assert 0 < mixed == encoded
    assert docs.filter("text IS NOT NULL AND size(piece_ids) = 0 AND length(text) > 0").isEmpty()


def test_copies_leave_no_fragments(spark, data_root):
    # Made-up lines; the second document copies the first, the third changes one line of it.
    lines = [" ".join(f"word{i}x{j}" for j in range(12)) for i in range(12)]
    texts = ["\n".join(lines), "\n".join(lines), "\n".join([*lines[:11], "another last line here"]),
             "\n".join([lines[0], *(" ".join(f"other{i}y{j}" for j in range(12)) for i in range(5))]), "", None]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, data_root)
    got = {r.doc_id: r.text for r in docs.collect()}
    assert got == {0: texts[0], 3: texts[3].split("\n", 1)[1], 4: "", 5: None}
