"""What each quality filter removes, in every order in which the filters can run.

Filters overlap, so how much one removes depends on those before it. The audit
keeps, for each part of the corpus (its source), the sorted list of rows that fail
each filter. Lists are cut into ranges of row numbers, so none outgrows a task. Within
a range, unions of lists and their differences come from merges that gallop: they
double their step until they pass the other list's next entry, and take everything
in between at once. Only sizes leave the range. They are summed over ranges, and the
steps of all orders are read off those sums.

The filters, by letter: A under 200 words; B fewer than half of the words distinct;
C over 2% of the characters in A-Z; D any of the characters ``#$%&*|``; E the same
text as a document with a smaller id.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcell.llm.skew import join_per_key
from sparkcell.llm.tables import read_table, stored

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"
WHITESPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Rows in one range of row numbers: the longest posting list.
RANGE_BITS = 16
SIZES = ["part", "before", "filter", "gone", "removed", "good", "toxic"]
SIZES_SCHEMA = "part string, before int, filter int, gone long, removed long, good long, toxic long"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text only; true where it fails."""
    bare = F.btrim(text, F.lit(WHITESPACE))
    words = F.when(F.length(bare) > 0, F.split(bare, SPACE)).otherwise(F.array().cast("array<string>"))
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def filter_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, part, A, B, C, D, E, good, toxic) for every row of ``docs``.

    A null text is empty and a null source is the part ''. ``labels`` says which
    documents are of quality 1 or toxic; repeated label rows count once, and a
    document without one is neither. Rows without an id have no smaller one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("part"),
                              F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"),
                              *(fails.alias(f) for f, fails in text_failures(text).items())), "filter-rows")
    groups = (rows.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1"))
    rows = join_per_key(rows, groups, ["h1", "h2"], "copies", "id")
    marks = (labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id"))
             .agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                  F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")))
    return rows.join(marks, "id", "left").select(
        "id", "part", "A", "B", "C", "D", F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias("E"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))


def posting_lists(failures: DataFrame) -> DataFrame:
    """(part, range, n_rows, A .. E, good, toxic): ascending row numbers per list.

    Rows are numbered as they are stored, so repeated ids stay apart and a range
    never holds more than 65,536 rows, whatever the size of its part.
    """
    numbered = stored(failures, "filter-failures").withColumn("row", F.monotonically_increasing_id())
    lists = [F.sort_array(F.collect_list(F.when(F.col(c), F.col("row")))).alias(c) for c in [*FILTERS, "good", "toxic"]]
    return (numbered.groupBy("part", F.shiftright("row", RANGE_BITS).alias("range"))
            .agg(F.count(F.lit(1)).alias("n_rows"), *lists))


def gallop(items: list[int], value: int, start: int) -> int:
    """The first place from ``start`` on whose item is at least ``value``."""
    step, end = 1, start
    while end < len(items) and items[end] < value:
        start, end, step = end + 1, end + step, step * 2
    return bisect_left(items, value, start, min(end, len(items)))


def union(lists: list[list[int]]) -> list[int]:
    """All items of several ascending lists, each once."""
    heads = [(items[0], k, 0) for k, items in enumerate(lists) if items]
    heapq.heapify(heads)
    out: list[int] = []
    while heads:
        value, k, at = heapq.heappop(heads)
        items = lists[k]
        end = gallop(items, heads[0][0], at) if heads else len(items)
        if end == at:                       # another list starts with the same item
            end = at + 1
        out.extend(items[at + 1:end] if out and out[-1] == value else items[at:end])
        if end < len(items):
            heapq.heappush(heads, (items[end], k, end))
    return out


def difference(items: list[int], without: list[int]) -> list[int]:
    """The items of one ascending list that are not in the other."""
    out: list[int] = []
    at = other = 0
    while at < len(items):
        other = gallop(without, items[at], other)
        if other == len(without):
            out.extend(items[at:])
            break
        end = gallop(items, without[other], at)
        out.extend(items[at:end])
        at = end + (end < len(items) and items[end] == without[other])
    return out


def n_common(few: list[int], many: list[int]) -> int:
    """How many items two ascending lists share."""
    if len(few) > len(many):
        few, many = many, few
    found = at = 0
    for value in few:
        at = gallop(many, value, at)
        if at == len(many):
            break
        found += many[at] == value
    return found


def removal_sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each range: what every filter removes after every set of others, as sizes."""
    for batch in batches:
        out = []
        for row in batch.itertuples():
            fails = [getattr(row, f).tolist() for f in FILTERS]
            good, toxic = row.good.tolist(), row.toxic.tolist()
            for before in range(2 ** len(FILTERS)):
                gone = union([fails[f] for f in range(len(FILTERS)) if before >> f & 1])
                for f in range(len(FILTERS)):
                    if not before >> f & 1:
                        removed = difference(fails[f], gone)
                        out.append((row.part, before, f, len(gone), len(removed), n_common(removed, good),
                                    n_common(removed, toxic)))
        yield pd.DataFrame(out, columns=SIZES)


def filter_orders() -> list[tuple[str, int, int, int]]:
    """(order, step, filters before it as bits, the step's filter) for all steps of all orders."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(FILTERS[g] for g in order), step, before, f))
            before |= 1 << f
    return steps


def interaction_audit(postings: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with counts of rows.

    ``kept`` stay after the step, ``removed`` go in it, and ``redundant`` fail its filter
    but went earlier. ``unique_fails`` fail this filter only. ``good_lost`` and
    ``toxic_lost`` are the removed rows with that label. ``shapley`` sums what the
    filter removes over all orders. An empty table has no parts.
    """
    sums = ("gone", "removed", "good", "toxic")
    sizes = (postings.mapInPandas(removal_sizes, SIZES_SCHEMA).groupBy("part", "before", "filter")
             .agg(*(F.sum(c).alias(c) for c in sums)))
    n, before = len(FILTERS), F.col("before")
    others = F.lit(2 ** n - 1) - F.call_function("shiftleft", F.lit(1), F.col("filter"))
    # A set of filters comes first in as many orders as it and the filters after this one can be arranged.
    orders = F.array(*(F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)))
    filters = sizes.groupBy("part", "filter").agg(
        F.max(F.when(before == 0, F.col("removed"))).alias("fails"),
        F.max(F.when(before == others, F.col("removed"))).alias("unique_fails"),
        F.sum(F.get(orders, F.bit_count("before")) * F.col("removed")).alias("shapley"))
    parts = postings.groupBy("part").agg(F.sum("n_rows").alias("n_rows"))
    steps = postings.sparkSession.createDataFrame(filter_orders(), "filter_order string, step int, before int, filter int")
    return (sizes.join(filters, ["part", "filter"]).join(parts, "part")
            .join(F.broadcast(steps), ["before", "filter"])
            .select("part", "filter_order", "step", (F.col("n_rows") - F.col("gone") - F.col("removed")).alias("kept"),
                    "removed", (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails",
                    F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"), "shapley"))


def filter_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the folder's documents and labels; see ``interaction_audit`` for the columns."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return interaction_audit(stored(posting_lists(filter_failures(docs, read_table(spark, folder, "labels"))),
                                    "filter-postings"))
