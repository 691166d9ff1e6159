"""The corpus pipeline: from raw documents to token ids for training.

Toxic documents go, lines that many documents share stay in one of them only, one
document of each group of near copies stays, sources are mixed to their target weights,
and the texts are encoded. ``STAGES`` names the steps in order. Each takes (spark, docs,
folder), where the folder holds further tables such as labels, and returns a DataFrame;
all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcell.llm import line_dedup, mixing, ngram_join, sentence_pieces, toxicity
from sparkcell.llm.tables import read_table, stored


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold, by a lexicon learned from the labels; null and empty texts too."""
    labels = read_table(spark, folder, "labels").filter(~toxicity.held_out())
    out = toxicity.scored(docs, toxicity.learn_lexicon(docs, labels))
    return out.filter(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the lines that one with a smaller id has; ``n_chars`` follows the text.

    A document that would lose more than half of its text is a copy rather than one with
    boilerplate. It stays whole, so that the next stage can recognise and drop it, instead of
    leaving a fragment. Null and empty texts stay as they are.
    """
    out = line_dedup.drop_shared_lines(docs)
    cut = (F.col("n_dropped") > 0) & (2 * F.length("kept") >= F.length("row.text"))
    new = {"text": F.when(cut, F.col("kept")).otherwise(F.col("row.text")),
           "n_chars": F.when(cut, F.length("kept")).otherwise(F.col("row.n_chars")).cast("long")}
    return out.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. Null and empty texts are no copies of anything."""
    return ngram_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, none to three times; null and empty texts add no words to it."""
    return mixing.repeated(mixing.mixed(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their SentencePiece ids; a null or empty text has none."""
    return sentence_pieces.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_shared_lines),
    ("ngram_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each one's result written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
