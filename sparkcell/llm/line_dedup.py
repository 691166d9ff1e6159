"""Dropping lines that many documents share.

Lines are compared by a key: the line without white space at its ends and with
A-Z in lower case. A key found in enough documents marks boilerplate; it is kept
in the document with the smallest id and dropped from all others.

One pass explodes each document's lines into (key hash, document, position)
and counts distinct documents per hash; partial aggregation leaves one row per
task for a line that a third of the corpus holds. Joining the shared hashes back
gives each document's positions to drop, and the text is put together again by
position. The few hashes that hold much of the table are joined without bringing
their lines together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcell.llm.skew import join_per_key
from sparkcell.llm.tables import read_table, stored

WHITESPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The form in which two lines count as the same."""
    return F.translate(F.btrim(line, F.lit(WHITESPACE)), _UPPER, _LOWER)


def shared_line_positions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """(id, text_hash, positions): 0-based positions of the lines that each text loses.

    Rows repeated under one id are one document for the purpose of counting two
    documents; rows without an id take no part. Keys are compared by 128 hash bits.
    """
    lines = (docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                     F.posexplode(F.split(text_col, "\n", -1)).alias("pos", "line"))
             .filter(F.length("line") >= min_chars)
             .select("id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
             .filter(F.length("key") >= min_chars)
             .select("id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    holders = lines.groupBy("h1", "h2").agg(F.min("id").alias("keeper"), F.max("id").alias("last"),
                                            F.count(F.lit(1)).alias("held"),
                                            *([] if min_docs <= 2 else [F.count_distinct("id").alias("n")]))
    shared = holders.filter(F.col("keeper") != F.col("last"))
    if min_docs > 2:
        shared = shared.filter(F.col("n") >= min_docs)
    shared = stored(shared.select("h1", "h2", "keeper", "held"), "shared-lines")
    dropped = (join_per_key(lines, shared, ["h1", "h2"], count="held", spread="id")
               .filter(F.col("id") != F.col("keeper")))
    return dropped.groupBy("id", "text_hash").agg(F.collect_set("pos").alias("positions"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """(row, kept, n_lines, n_dropped) for every row of ``docs``.

    ``row`` holds the input row as a struct, so its column names cannot clash;
    ``kept`` is the text without the lines that it loses. A null or empty text is
    one empty line and comes back as an empty text. A document that loses every
    line also has an empty ``kept``.
    """
    positions = shared_line_positions(docs, id_col, text_col, min_chars, min_docs)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    joined = rows.withColumn("text_hash", F.xxhash64("text")).join(positions, ["id", "text_hash"], "left")
    lines = F.split("text", "\n", -1)
    # array_except hashes, so a long document with many dropped lines stays linear.
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "positions"),
                       lambda i: F.get("lines", i))
    return (joined.withColumn("lines", lines)
            .select("row", F.when(F.col("positions").isNull(), F.col("text"))
                    .otherwise(F.array_join(kept, "\n")).alias("kept"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.when(F.col("positions").isNull(), 0).otherwise(F.size("positions")).cast("long")
                    .alias("n_dropped")))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of the text that stays."""
    out = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select(F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped",
                      F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
