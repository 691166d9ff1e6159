"""SentencePiece ids against the library, and the way back."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from sparkcell.llm.sentence_pieces import PieceModel, decoded, encoded, piece_report

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(data_root):
    library, model = SentencePieceProcessor(model_file=MODEL), PieceModel(Path(MODEL).read_bytes(), most=500)
    rng = random.Random(3)
    texts = ["", " ", "\n", "  a  b\n c\t d  ", "中文 字🙂 ok", "▁a ▁ b", "x" * 5000, *(" " * k for k in range(1, 40))]
    texts += ["".join(rng.choice(letters) for _ in range(40))
              for letters in ("ab ▁\nthe  in", "aeinrst", "0123456789 .", "éèêabc ") for _ in range(300)]
    for at in range(0, len(texts), 100):
        some = texts[at:at + 100]
        for text, ids in zip(some, model.encode(some)):
            ids = np.frombuffer(ids, np.int32).tolist()
            assert ids == library.encode(text)
            assert model.decode(ids) == text.replace("▁", " ")


def test_odd_rows_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", 7), (1, "a b", 7), (2, None, 8), (None, "", 9)],
                                 "doc_id long, text string, piece_ids int")
    out = encoded(docs, MODEL)
    assert out.columns == ["doc_id", "text", "piece_ids"]
    assert [r.piece_ids is None for r in out.orderBy("doc_id").collect()] == [False, False, False, True]
    back = {(r.doc_id, r.text) for r in decoded(out, MODEL).collect()}
    assert back == {(1, "a b"), (2, None), (None, "")}
    assert encoded(docs.limit(0), MODEL).count() == 0


def test_whole_table(spark, data_root):
    rows = piece_report(spark, os.path.join(data_root, "odd")).collect()
    assert len(rows) == 1000
    assert all(r.decodes is not False and (r.piece_ids is None or r.n_pieces == len(r.piece_ids)) for r in rows)
