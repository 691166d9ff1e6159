"""Near-duplicate texts by the Jaccard similarity of their word shingles.

An exact similarity join by prefixes of adaptive length, in four steps:

1. Every text's shingles are hashed and dealt to buckets in packed form, to learn how
   many of them occur in another text. A text can only have a partner if that holds for
   the share of its shingles that the similarity asks for; most texts end here. A
   shingle that several texts of one block share is sent once, so no bucket fills up
   with a shingle that a third of the corpus holds.
2. Texts with equal sets become one representative. Its shingles are ordered from
   rare to frequent, and a prefix of them is posted: the plain prefix length plus
   ``level - 1``, where the level grows with the candidates that the prefix would
   bring. Two similar texts share at least the smaller of their levels in posted
   shingles, so a longer prefix asks for more shared ones before a pair is verified.
3. Texts that post the same shingle are compared with a few of them, the pivots,
   which joins large groups of near copies with few comparisons.
4. All pairs across the components found so far that share enough posted shingles are
   verified. Pairs inside a component would add nothing. Where very many texts post one
   shingle, its pairs are not written out: blocks of its texts are multiplied as
   matrices, and only what joins two components comes back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcell.functions.joins import small_table_bound
from sparkcell.functions.lineage import cut_lineage
from sparkcell.llm.shingles import portions, shingle_sets
from sparkcell.llm.tables import read_table, stored
from sparkcell.operators.graph import connected_components

PERCENT = 75
# Keys of the texts that may have partners are broadcast up to this number (8 bytes each).
BROADCAST_KEYS = 1_000_000
# A prefix whose shingles bring this many candidates gets a second level; each doubling one more.
CHEAP_CANDIDATES = 256
PIVOTS, PIVOT_ROUNDS = 3, 2
# A shingle posted by more texts than this is handled in blocks of about so many texts.
LONG_LIST, BLOCK_TEXTS = 100, 800


def _small(keys: DataFrame) -> DataFrame:
    """``keys`` marked for broadcast if they are few; else the join shuffles."""
    return F.broadcast(keys) if small_table_bound(keys, BROADCAST_KEYS) else keys


def _packed(n_buckets: int) -> Callable:
    """Turns (key, text) rows into one row per block of texts and bucket.

    ``hashes`` holds 32 bits of each shingle that one text of the block has, ``steps``
    which text that is (as differences), and ``common`` the shingles that several have.
    One bucket also gets the texts' ``keys``, their ``sizes``, and how many of their
    shingles are ``shared`` inside the block.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, block in enumerate(p for batch in batches for p in portions(batch, "text")):
            text, hashes = shingle_sets(block.column("text"))
            order = np.argsort(hashes)
            ordered = hashes[order]
            same = np.zeros(len(ordered) + 1, bool)
            same[1:-1] = ordered[1:] == ordered[:-1]
            several = np.zeros(len(ordered), bool)
            several[order] = same[:-1] | same[1:]
            common = ordered[~same[:-1] & same[1:]]

            def dealt(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                bucket = ((found >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                return order, found[order].astype(np.uint32), np.searchsorted(bucket[order], np.arange(n_buckets + 1))

            lone_text = text[~several]
            order, lone, at = dealt(hashes[~several])
            lone_text = lone_text[order].astype(np.uint16)
            _, common, common_at = dealt(common)
            keys = block.column("key").to_numpy()
            counts = [np.bincount(t, minlength=len(keys)).astype(np.int32).tobytes() for t in (text, text[several])]
            owner = int(keys[0]) % n_buckets
            rows = [{"bucket": b, "block": part + number, "texts": len(keys),
                     "keys": keys.tobytes() if b == owner else b"", "hashes": lone[at[b]:at[b + 1]].tobytes(),
                     "steps": np.diff(lone_text[at[b]:at[b + 1]], prepend=np.uint16(0)).tobytes(),
                     "common": common[common_at[b]:common_at[b + 1]].tobytes(),
                     "sizes": counts[0] if b == owner else b"", "shared": counts[1] if b == owner else b""}
                    for b in range(n_buckets) if b == owner or at[b] < at[b + 1] or common_at[b] < common_at[b + 1]]
            yield pa.RecordBatch.from_pylist(rows, PACKED)
    return pack


PACKED = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("texts", pa.int32()), *((name, pa.binary()) for name in
                                              ("keys", "hashes", "steps", "common", "sizes", "shared"))])


def _shared_in_bucket(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block: how many of each text's shingles in this bucket other texts have too."""
    blocks = [row for batch in batches for row in batch.itertuples(index=False)]
    hashes = [np.frombuffer(kind, np.uint32) for b in blocks for kind in (b.hashes, b.common)]
    if not blocks:
        return
    found = np.concatenate(hashes)
    order = np.argsort(found)
    ordered = found[order]
    same = np.zeros(len(ordered) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    repeated = np.zeros(len(ordered), bool)
    repeated[order] = same[:-1] | same[1:]
    at = 0
    for block in blocks:
        n = len(block.hashes) // 4
        text = np.cumsum(np.frombuffer(block.steps, np.uint16), dtype=np.uint16)
        shared = np.bincount(text[repeated[at:at + n]], minlength=block.texts).astype(np.int32)
        at += n + len(block.common) // 4
        if block.keys:
            shared += np.frombuffer(block.shared, np.int32)
        if block.keys or shared.any():
            yield pd.DataFrame([(block.block, block.keys, block.sizes, shared.tobytes())],
                               columns=["block", "keys", "sizes", "shared"])


def _summed(block: pd.DataFrame) -> pd.DataFrame:
    """(key, size, shared) of one block's texts from the rows of all buckets."""
    shared = sum(np.frombuffer(counts, np.int32) for counts in block.shared)
    keys, sizes = (np.frombuffer(b"".join(block[name]), kind) for name, kind in (("keys", np.int64), ("sizes", np.int32)))
    return pd.DataFrame({"key": keys, "size": sizes, "shared": shared})


def shared_shingles(rows: DataFrame) -> DataFrame:
    """(key, size, shared) of (key, text) rows: distinct shingles, and those that may occur elsewhere.

    ``shared`` is never too low. It may be too high where 32 hash bits agree within a bucket.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = rows.mapInArrow(_packed(n), "bucket int, block long, texts int, keys binary, hashes binary, "
                                         "steps binary, common binary, sizes binary, shared binary")
    return (packed.repartitionById(n, F.col("bucket")).drop("bucket")
            .mapInPandas(_shared_in_bucket, "block long, keys binary, sizes binary, shared binary")
            .groupBy("block").applyInPandas(_summed, "key long, size long, shared long")
            .groupBy("key").agg(F.max("size").alias("size"), F.sum("shared").alias("shared")))


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, shingles) of (key, text) rows."""
    for block in (p for batch in batches for p in portions(batch, "text")):
        text, hashes = shingle_sets(block.column("text"))
        ends = np.searchsorted(text, np.arange(block.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [block.column("key"), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))],
            ["key", "shingles"])


def _needed(size, percent: int):
    """Shingles that a text must share with any partner."""
    return F.ceil(size * percent / F.lit(100))


def _posted(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, node, at, size, repeated, level) for the adaptive prefix of each set."""
    tokens = sets.select("node", F.explode("shingles").alias("shingle"))
    frequent = tokens.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    ordered = (tokens.join(frequent, "shingle").groupBy("node")
               .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("tokens")))
    # Shingles of one set alone come first in the order, so they shorten the prefix that is posted.
    plain = F.size("tokens") - F.col("needed") + 1
    cost = F.aggregate(F.slice("tokens", 1, plain), F.lit(0).cast("long"), lambda n, t: n + t["df"] - 1)
    level = F.least(F.col("needed"), 1 + F.floor(F.log2(1 + cost / F.lit(CHEAP_CANDIDATES)))).cast("int")
    return (ordered.join(sets.select("node", F.size("shingles").alias("size")), "node")
            .withColumn("needed", _needed(F.col("size"), percent).cast("int"))
            .filter(plain > 0).withColumn("level", level)
            .select("node", "size", F.size("tokens").alias("repeated"), "level",
                    F.posexplode(F.slice("tokens", 1, plain + F.col("level") - 1)).alias("at", "token"))
            .select("token.shingle", "node", "at", "size", "repeated", "level"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs of nodes whose sets are similar enough."""
    def side(name):
        return sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))

    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(both * 100 >= union * percent).select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _across(posted: DataFrame, components: DataFrame) -> DataFrame:
    """Postings with their node's component and their shingle's number of texts.

    Shingles that a single component posts are left out.
    """
    placed = posted.join(components, "node")
    mixed = (placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.count(F.lit(1)).alias("texts"))
             .filter("low < high").select("shingle", "texts"))
    return placed.join(mixed, "shingle")


def _pivot_pairs(postings: DataFrame, seed: int) -> DataFrame:
    """Each node with a few nodes of another component that post the same shingle."""
    pivots = [F.min(F.struct(F.xxhash64(F.lit(PIVOTS * seed + k), "node"), F.col("node").alias("b"),
                             F.col("component").alias("other"))) for k in range(PIVOTS)]
    chosen = postings.groupBy("shingle").agg(F.array_distinct(F.array(*pivots)).alias("pivots"))
    return (postings.join(chosen, "shingle")
            .select(F.col("node").alias("a"), "component", F.explode("pivots").alias("pivot"))
            .filter(F.col("component") != F.col("pivot.other")).select("a", "pivot.b").distinct())


def _remaining_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """All pairs across components that share enough posted shingles to be similar."""
    columns = ["node", "component", "at", "size", "repeated", "level"]
    left = postings.select("shingle", *[F.col(c).alias(f"{c}_a") for c in columns])
    right = postings.select("shingle", *[F.col(c).alias(f"{c}_b") for c in columns])
    level = F.least("level_a", "level_b")
    overlap = F.ceil((F.col("size_a") + F.col("size_b")) * percent / F.lit(100 + percent) - 1e-9)
    in_prefix = [F.col(f"at_{s}") < F.col(f"repeated_{s}") - overlap + level for s in "ab"]
    return (left.join(right, (left.shingle == right.shingle) & (F.col("component_a") < F.col("component_b"))
                      & in_prefix[0] & in_prefix[1])
            .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(level).alias("level"))
            .filter("n >= level").select("a", "b"))


def _grouped(texts: DataFrame, percent: int) -> DataFrame:
    """(id, key, size, smallest) for each of the (id, key, text) rows, smallest being null for texts on their own."""
    sizes = stored(shared_shingles(texts.select("key", "text")), "shingle-counts")
    alike = sizes.filter((F.col("size") > 0) & (F.col("shared") * 100 >= F.col("size") * percent)).select("key")
    sets = stored(texts.join(_small(alike), "key", "left_semi").select("key", "text").distinct()
                  .mapInArrow(_sets, "key long, shingles array<long>")
                  .withColumn("digest", F.struct(F.xxhash64("shingles"), F.xxhash64(F.lit(1), "shingles"))),
                  "shingle-sets")
    nodes = cut_lineage(sets.groupBy("digest").agg(F.min("key").alias("node")))
    members = cut_lineage(sets.select("key", "digest").join(nodes, "digest").select("key", "node"))
    sets = stored(sets.join(nodes.select(F.col("node").alias("key")), "key", "left_semi")
                  .select(F.col("key").alias("node"), "shingles"), "distinct-sets")
    posted = stored(_posted(sets, percent), "posted-shingles")
    nodes = nodes.select("node")
    components = nodes.withColumn("component", F.col("node"))
    links = None
    for step in range(PIVOT_ROUNDS + 1):
        postings = _across(posted, components)
        if step < PIVOT_ROUNDS:
            found = _similar(_pivot_pairs(postings, step), sets, percent)
        else:
            postings = cut_lineage(postings)
            # A pair that shares a long list is verified there, whatever else it shares.
            found = (_similar(_remaining_pairs(postings.filter(F.col("texts") <= LONG_LIST), percent), sets, percent)
                     .unionByName(_joined_in_blocks(postings.filter(F.col("texts") > LONG_LIST), sets, percent)))
        found = cut_lineage(found)
        links = found if links is None else links.unionByName(found)
        components = cut_lineage(connected_components(nodes, links))
    keys = texts.select("id", "key").distinct()
    placed = cut_lineage(keys.join(sizes.select("key", "size"), "key")
                         .join(members.join(components, "node").select("key", "component"), "key", "left"))
    smallest = (placed.filter("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("smallest")))
    return placed.join(smallest, "component", "left").select("id", "key", "size", "smallest")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, key, text): the key stands for one text under one id, so rows that repeat an id don't mix."""
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))


def _joined_in_blocks(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst) pairs that join components, among all texts that post the same shingle."""
    blocks = F.ceil(F.col("texts") / F.lit(BLOCK_TEXTS))
    own, other = F.pmod(F.xxhash64("node"), blocks), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    placed = (postings.select("shingle", "node", "component", own.alias("own"), other.alias("other"))
              .select("shingle", "node", "component", "own", F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j")))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        left, right = (group[group.own == group[side].iloc[0]] for side in "ij")
        found = _overlaps(left.shingles, right.shingles)
        sizes = [side.shingles.map(len).to_numpy()[:, None] for side in (left, right)]
        similar = found * 100 >= (sizes[0] + sizes[1].T - found) * percent
        components = [side.component.to_numpy() for side in (left, right)]
        similar &= components[0][:, None] != components[1]
        a, b = np.nonzero(similar)
        # One pair for each two components is enough.
        _, first = np.unique(np.stack([components[0][a], components[1][b]]), axis=1, return_index=True)
        return pd.DataFrame({"src": left.node.to_numpy()[a[first]], "dst": right.node.to_numpy()[b[first]]})

    return (placed.join(sets, "node").groupBy("shingle", "i", "j")
            .applyInPandas(join, "src long, dst long").distinct())


def _overlaps(left: pd.Series, right: pd.Series, width: int = 4096) -> np.ndarray:
    """How many elements each list of ``left`` has in common with each of ``right``."""
    sides = [(np.repeat(np.arange(len(lists)), lists.map(len)), np.concatenate(lists.to_numpy())) for lists in (left, right)]
    both = np.intersect1d(sides[0][1], sides[1][1])
    out = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(both), width):
        some = both[at:at + width]
        tables = []
        for row, values in sides:
            column = np.minimum(np.searchsorted(some, values), len(some) - 1)
            has = some[column] == values
            table = np.zeros((row[-1] + 1, len(some)), np.float32)
            table[row[has], column[has]] = 1
            tables.append(table)
        out += tables[0] @ tables[1].T
    return out


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component): the smallest id reachable over similar texts.

    Texts link when their sets of five-word shingles have a Jaccard similarity of at
    least ``percent`` in a hundred. A text without words, or null, links with nothing.
    Equal rows come back once; rows with one id and different texts each come back.
    A null id never names a component that has another.
    """
    return (_grouped(_keyed(docs, id_col, text_col), percent)
            .select("id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "id").alias("component")))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the group's smallest id.

    Rows that are alone in their group stay, texts without words among them. Equal
    (id, text) rows are a group too.
    """
    groups = cut_lineage(_grouped(_keyed(docs, id_col, text_col), percent).filter("smallest IS NOT NULL"))
    keepers = groups.filter("id = smallest").groupBy("smallest").agg(F.min("key").alias("key"))
    dropped = groups.select("key").join(keepers, "key", "left_anti").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("key"))
    repeated = cut_lineage(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"))
    left = rows.join(_small(cut_lineage(dropped)), "key", "left_anti")
    once = left.join(_small(repeated), "key", "left_anti")
    if not repeated.isEmpty():
        once = once.unionByName(left.join(_small(repeated), "key", "left_semi").dropDuplicates(["key"]))
    return once.select("row.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and its component of near copies."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), "n_shingles",
                                        F.col("component").alias("component_id"))
