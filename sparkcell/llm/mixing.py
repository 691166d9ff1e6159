"""Mixing sources to target weights.

Sources in code-point order (null last) take the given weights in turn and share
the corpus's words by them. No source is used more than ``max_repeats`` times; what
a source cannot fill is shared again among the others by weight.

A source's target is met with whole copies of all its documents plus a part of
them. The part is every document whose id hash lies below a threshold. The
threshold comes from nested histograms: words are summed by source and hash
bucket, the budget runs out in one bucket, and only that bucket is split further,
until one document decides. No step sorts documents, and reruns choose alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcell.functions.joins import small_table_bound
from sparkcell.functions.lineage import cut_lineage
from sparkcell.functions.ranking import add_positions
from sparkcell.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS, BUCKET_BITS = 60, 10
# A per-source table of at most this many rows is broadcast (a few MB).
BROADCAST_SOURCES = 50_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place(id_col: str) -> Column:
    """A document's fixed place in 0 .. 2^60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), id_col), 64 - HASH_BITS)


def _by_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``sources``, which has one row per ``source``."""
    sources = sources.withColumnRenamed("source", "source_")
    if small_table_bound(sources, BROADCAST_SOURCES):
        sources = F.broadcast(sources)
    return rows.join(sources, F.col("source").eqNullSafe(F.col("source_")), how).drop("source_")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """(source, source_size, target) from (source, size) rows."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = add_positions(totals, [F.col("source").asc_nulls_last()], name="rank")
    weight = F.get(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights)).cast("int"))
    ranked = cut_lineage(ranked.select("source", "source_size", weight.alias("weight")))
    limit = F.col("source_size") * float(max_repeats)
    share, full = 0.0, None
    while True:
        # A source is full once its share of the rest reaches its limit; shares only grow.
        is_full = F.lit(share) * F.col("weight") > limit
        sums = ranked.select(F.sum("source_size"), F.sum(F.when(is_full, limit)),
                             F.sum(F.when(~is_full, F.col("weight"))), F.count_if(is_full)).first()
        if sums[3] == full or not sums[2]:
            break
        full = sums[3]
        share = ((sums[0] or 0) - (sums[1] or 0.0)) / sums[2]
    return ranked.select("source", "source_size",
                         F.least(F.lit(share) * F.col("weight"), limit).alias("target"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """(source, source_size, target, copies, threshold) from (id, source, size) rows.

    Every document of a source is taken ``copies`` times, and once more if its
    place lies below ``threshold``.
    """
    rows = stored(docs.select("source", "size", _place("id").alias("place")), "mix-sizes")
    targets = source_targets(rows, weights, max_repeats)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = cut_lineage(targets.withColumn("copies", copies))
    state = plan.select("source", F.lit(0).cast("long").alias("low"),
                        (F.col("target") - F.col("copies") * F.col("source_size")).alias("rest"),
                        F.when(F.col("source_size") == 0, F.lit(0)).cast("long").alias("threshold"))
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        state = cut_lineage(_refined(rows, state, shift))
        if state.filter("threshold IS NULL").isEmpty():
            break
    thresholds = state.select(F.col("source").alias("of"), "threshold")
    return cut_lineage(plan.join(thresholds, F.col("source").eqNullSafe(F.col("of"))).drop("of"))


def _refined(rows: DataFrame, state: DataFrame, shift: int) -> DataFrame:
    """Split the open part of each source into buckets and go on in the one where the budget ends."""
    unsettled = state.filter("threshold IS NULL").select("source", "low", "rest")
    bucket = F.shiftright(F.col("place") - F.col("low"), shift)
    sums = (_by_source(rows, unsettled)
            .filter((F.col("place") >= F.col("low")) & (bucket < 2 ** BUCKET_BITS))
            .groupBy("source", "low", "rest", bucket.alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")))
    upto = Window.partitionBy("source").orderBy("bucket")
    ends = (sums.withColumn("before", F.sum("words").over(upto) - F.col("words"))
            .filter(F.col("before") <= F.col("rest"))
            .groupBy("source", "low", "rest")
            .agg(F.max(F.struct("bucket", "before", "words", "n")).alias("end"))
            .select("source", "low", "rest", "end.*"))
    left = F.col("rest") - F.col("before")
    start = F.col("low") + F.shiftleft(F.col("bucket"), shift)
    after = start + F.lit(2 ** shift).cast("long")
    settled = (F.col("n") == 1) | F.lit(shift == 0)
    decided = F.when(settled, F.when(left * 2 >= F.col("words"), after).otherwise(start))
    return (state.filter("threshold IS NOT NULL")
            .unionByName(ends.select("source", start.alias("low"), left.alias("rest"),
                                     decided.alias("threshold"))))


def mixed(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
          weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """(row, size, source_size, target, times) for every row of ``docs``.

    ``row`` holds the input row as a struct; ``times`` says how often the mix takes
    it, 0 to ``max_repeats``. A null text has size 0, a null source is a source of
    its own, and rows with equal ids in one source are taken or left together.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(text_col).alias("size"))
    plan = mixing_plan(rows.select("id", "source", "size"), weights, max_repeats)
    # Where whole copies meet the target, documents without words could lie below the threshold too.
    times = F.least(F.col("copies") + F.when(_place("id") < F.col("threshold"), 1).otherwise(0), F.lit(max_repeats))
    return _by_source(rows, plan).select("row", "size", "source_size", "target", times.cast("int").alias("times"))


def repeated(mix: DataFrame) -> DataFrame:
    """The mix's rows themselves, each as often as it is taken."""
    return (mix.filter("times > 0")
            .select(F.explode(F.array_repeat("row", F.col("times"))).alias("row")).select("row.*"))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixed(docs).select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
                              (F.col("times") * F.col("size")).alias("taken"))
