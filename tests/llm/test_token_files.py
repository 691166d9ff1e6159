"""Token files against encoding each text with the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from sparkcell.llm.token_files import read_documents, token_file_report, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: runs of white space, other scripts, contractions, control characters.
TEXTS = ["", None, "  a  b\n c\t d  ", "a\xa0 b  \n\n  c", "'s don't  's", "x" * 300, "中文 字🙂 ok", " ", " \n ",
         "a　b 　c", "\x1c a \x1f b", " " * 9, "Plain words, then more.\nA line " * 50]
TOKENIZER = Tokenizer.from_file(VOCABULARY)


def library_ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def test_round_trip_of_odd_texts(spark, tmp_path):
    rows = [(100 - 7 * i, text, "clash") for i, text in enumerate(TEXTS)] + [(None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    parts = write_token_files(docs, str(tmp_path), VOCABULARY)
    got = read_documents(parts, str(tmp_path), "ids array<int>", lambda ids: (ids.astype(np.int32),)).collect()
    start = 0
    for row, (doc_id, text, _) in zip(sorted(got, key=lambda r: r.start), sorted(rows, key=lambda r: r[0] or -1000)):
        want = library_ids(text)
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(want), want)
        start += len(want)
    assert len(got) == len(rows)


def test_added_tokens_keep_their_ids(spark, tmp_path):
    # Made up for the test: texts that spell out a special token, and one that only nearly does.
    texts = ["one <|endoftext|> two  three", "<|endoftext|>", "end<|endoftext|><|endoftext|>\n x", "<|endoftext |> no"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = write_token_files(docs, str(tmp_path), VOCABULARY)
    got = read_documents(parts, str(tmp_path), "ids array<int>", lambda ids: (ids.astype(np.int32),)).collect()
    assert {row.doc_id: row.ids for row in got} == {k: library_ids(text) for k, text in enumerate(texts)}
    special = TOKENIZER.token_to_id("<|endoftext|>")
    assert [library_ids(text).count(special) for text in texts] == [1, 1, 2, 0]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    parts = write_token_files(docs, str(tmp_path), VOCABULARY)
    assert read_documents(parts, str(tmp_path), "n int", lambda ids: (len(ids),)).count() == 0


def test_whole_table(spark, data_root):
    path = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    got = {r.doc_id: r for r in token_file_report(spark, path).collect()}
    assert len(got) == len(docs)
    start = 0
    for doc_id, text in docs:
        ids = np.array(library_ids(text), "<u4")
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
