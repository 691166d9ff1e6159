"""Toxicity scores: folding, exceptions, and accuracy on labels kept back from learning."""

from __future__ import annotations

import os

from sparkcell.llm.toxicity import Lexicon, folded, learn_lexicon, scored, toxicity_report


def test_folding_and_exceptions():
    lexicon = Lexicon({"trash": 3.0, "idiot": 4.0}).ready()
    for text in ("Idiot", "such an 1d10t!", "іdіоt", "ｉｄｉｏｔｓ"):
        assert [w for _, w in lexicon.hits(folded(text))] == [4.0]
    assert lexicon.hits(folded("the trash can, a trash bag")) == []
    assert [s for s, _ in lexicon.hits(folded("trash can of trash"))] == [13]
    assert lexicon.hits(folded("untrashed")) == []


def test_held_out_labels(spark, data_root):
    for folder, least in (("sf0.1", 0.9), ("sf0.01", 0.6)):
        path = os.path.join(data_root, folder)
        labels = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "toxic")
        rows = toxicity_report(spark, path).join(labels, "doc_id").filter("held_out").collect()
        hit = sum(r.predicted and r.toxic for r in rows)
        assert hit >= least * sum(r.toxic for r in rows)
        assert hit >= 0.9 * sum(r.predicted for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "bad scum " * 9, "x"), (1, None, "y"), (None, "", "z"), (2, "fine words", None)],
                                 "doc_id long, text string, score string")
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs, empty)
    assert lexicon.weights == {}
    rows = scored(docs, Lexicon({"scum": 5.0}, slope=3.0)).collect()
    assert {r.row["score"]: r["score"] > 0.5 for r in rows} == {"x": True, "y": False, "z": False, None: False}
    assert scored(docs.limit(0), lexicon).count() == 0
