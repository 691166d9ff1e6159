"""Removing long strings that occur more than once, by suffix arrays.

A byte goes when it lies in a string of ``span`` bytes that also starts somewhere else.
Every such string, here called a window, is named by an anchor: its shorter string with the
smallest hash. Equal windows have equal anchors, so windows can be dealt out by anchor and
still meet. Neighbouring windows with one anchor travel as one passage. Anchors that occur
once are done with, copies of a passage are counted and travel once, and the rest goes to
tasks that each build suffix arrays over a few megabytes.

A suffix array is sorted in two stages. Only suffixes smaller than their successors are
compared. All others follow from a scan over the buckets of first bytes: what precedes a
sorted suffix is itself in order. Then neighbours in the array are compared, and windows
that share their whole length with a neighbour are repeated.

An anchor with very many different passages would outgrow a task. Its windows are
compared by their hashes, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcell.functions.joins import small_table_bound
from sparkcell.llm.skew import join_per_key
from sparkcell.llm.tables import read_table, stored

SPAN = 400
# Bytes hashed at once, bytes of passages in one suffix array, and windows in one passage.
BLOCK, ARRAY_BYTES, PASSAGE_WINDOWS = 1 << 21, 1 << 21, 4096
# Different passages of one anchor that a single task may compare.
CROWD = 4000
BROADCAST_ANCHORS = 100_000
_random = np.random.default_rng(11)
_BYTE = _random.integers(0, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD1342543DE82EF95
_CACHE: dict[str, np.ndarray] = {}

PASSAGES = "doc1 long, doc2 long, start long, windows int, anchor long, content long, anchors long"
REPEATS = "anchor long, content long, copies long, spans array<struct<first:int,last:int>>"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


class RollingHash:
    """64-bit hashes of any stretch of ``data``, from one pass."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(_CACHE.get("up", ())) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2 ** 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                _CACHE[name] = np.multiply.accumulate(steps)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE[data] * _CACHE["up"][:n - 1], out=self.sums[1:])
        self.down = _CACHE["down"]

    def all(self, length: int) -> np.ndarray:
        count = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:count]) * self.down[:count])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])


def passages(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, anchor, content, anchors) of all passages of texts that lie end to end in ``data``.

    ``anchors`` says how often the anchor occurs as one: more than once where text repeats itself.
    """
    gram = span // 3
    reach = span - gram + 1
    found = []
    for low in range(0, max(len(data) - span + 1, 0), BLOCK):
        part = data[low:low + BLOCK + span - 1]
        hashes = RollingHash(part)
        grams = hashes.all(gram)
        # High bits rank the grams, low bits say where; the leftmost of equals wins.
        least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < reach:
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        anchor = grams[place]
        # A window must end where its text does, or before.
        at = np.arange(low, low + len(anchor))
        text = np.searchsorted(offsets, at, "right") - 1
        whole = at + span <= offsets[text + 1]
        new = np.ones(len(anchor) + 1, bool)
        new[1:-1] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]) | (text[1:] != text[:-1])
        edges = np.flatnonzero(new)
        sizes = np.diff(edges)
        pieces = -(-sizes // PASSAGE_WINDOWS)
        first = np.repeat(edges[:-1], pieces)
        first = first + PASSAGE_WINDOWS * (np.arange(len(first)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        count = np.diff(np.append(first, edges[-1]))
        first, count = first[whole[first]], count[whole[first]]
        moves = np.cumsum(np.append(0, place[1:] != place[:-1]))
        found.append((text[first], at[first] - offsets[text[first]], count, anchor[first],
                      hashes.of(first, first + count + span - 1), 1 + moves[first + count - 1] - moves[first]))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    return tuple(np.concatenate(column) for column in zip(*found))


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values' bytes end to end, and where each starts, with the end."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _passages_of(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, start, count, anchor, content, anchors = passages(*_binary(batch.column("text")), span)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc1").take(pa.array(text)), batch.column("doc2").take(pa.array(text)), pa.array(start),
                 pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array(anchors.astype(np.int64))],
                ["doc1", "doc2", "start", "windows", "anchor", "content", "anchors"])
    return run


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted places of ``data`` in the order of their suffixes, which is exact for ``depth`` bytes.

    Suffixes equal that far come next to each other.
    """
    n = len(data)
    differs = np.flatnonzero(np.append(data[:-1] != data[1:], True))
    change = differs[np.searchsorted(differs, np.arange(n))]
    rises = np.append(data, 255)[change] <= np.append(data, 255)[change + 1]
    # A falling suffix is placed by its successor, so the scan needs all up to the next rising one.
    rising = np.flatnonzero(np.append(rises, True))
    until = rising[np.searchsorted(rising, np.flatnonzero(wanted))]
    needed = np.zeros(n + 2, np.int64)
    np.add.at(needed, np.flatnonzero(wanted), 1)
    np.add.at(needed, until + 1, -1)
    needed = np.cumsum(needed)[:n] > 0
    buffer = data.tobytes()
    direct = np.flatnonzero(needed & rises)
    direct = direct[np.argsort(data[direct], kind="stable")]
    borders = np.searchsorted(data[direct], np.arange(257))
    falls = needed & ~rises
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        done, news = [], np.concatenate(buckets[byte] or [direct[:0]])
        while len(news):
            done.append(news)
            before = news[news > 0] - 1
            news = before[falls[before] & (data[before] == byte)]
        own = direct[borders[byte]:borders[byte + 1]].tolist()
        own.sort(key=lambda i: buffer[i:i + depth])
        done.append(np.array(own, np.int64))
        row = np.concatenate(done)
        out.append(row)
        before = row[row > 0] - 1
        before = before[falls[before] & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        values, starts = np.unique(data[before], return_index=True)
        for value, places in zip(values, np.split(before, starts[1:])):
            buckets[value].append(places)
    order = np.concatenate(out)
    return order[wanted[order]]


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix shares with the next in order, up to ``most``."""
    windows = np.lib.stride_tricks.sliding_window_view(data, most)
    shared = np.zeros(max(len(order) - 1, 0), np.int64)
    for at in range(0, len(shared), 4096):
        here = order[at:at + 4097]
        rows = windows[here]
        differs = rows[:-1] != rows[1:]
        shared[at:at + 4096] = np.where(differs.any(1), differs.argmax(1), most)
    return shared


def repeated_windows(texts: pa.Array, copies: np.ndarray, span: int) -> pa.Array:
    """For each passage the runs of its windows that occur elsewhere; all, if it has copies."""
    data, offsets = _binary(texts)
    wanted = np.zeros(len(data) + 1, np.int8)
    wanted[offsets[:-1]] += 1
    wanted[offsets[1:] - span + 1] -= 1
    wanted = np.cumsum(wanted[:-1]) > 0
    order = suffix_order(data, wanted, span)
    equal = common_prefixes(data, order, span) >= span
    repeated = np.zeros(len(data) + 2, bool)
    repeated[1 + order[:-1][equal]] = repeated[1 + order[1:][equal]] = True
    repeated[1:-1] |= np.repeat(copies > 1, np.diff(offsets)) & wanted
    edges = np.diff(repeated.astype(np.int8))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    text = np.searchsorted(offsets, first, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array((first - offsets[text]).astype(np.int32)),
                                        pa.array((last - offsets[text]).astype(np.int32))], ["first", "last"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)), spans)


def _suffix_arrays(span: int):
    """Rows come ordered by anchor; an array covers whole anchors."""
    def solved(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        column = {name: rows.column(name).combine_chunks() for name in ("anchor", "content", "copies", "text")}
        spans = repeated_windows(column["text"], column["copies"].to_numpy(), span)
        return pa.RecordBatch.from_arrays([column["anchor"], column["content"], column["copies"], spans],
                                          ["anchor", "content", "copies", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            sizes = np.cumsum(np.diff(_binary(batch.column("text"))[1]))
            edges = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors))
            if held and len(anchors) and held[-1].column("anchor")[-1].as_py() != anchors[0]:
                edges = np.append(0, edges)
            start = 0
            for edge in edges[:-1]:
                upto = sizes[edge - 1] if edge else 0
                if size + upto - (sizes[start - 1] if start else 0) >= ARRAY_BYTES:
                    held.append(batch.slice(start, edge - start))
                    yield solved(pa.Table.from_batches(held))
                    held, size, start = [], 0, int(edge)
            if start < len(anchors):
                held.append(batch.slice(start))
                size += sizes[-1] - (sizes[start - 1] if start else 0)
        if held:
            yield solved(pa.Table.from_batches(held))
    return run


def _slices(span: int):
    """The wanted passages' bytes, cut from their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            passage = wanted.flatten()
            of = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            data, offsets = _binary(batch.column("text"))
            begin = offsets[of] + passage.field("start").to_numpy()
            end = begin + passage.field("windows").to_numpy() + span - 1
            view = memoryview(data)
            for at in range(0, len(of), 10_000):
                part = passage.slice(at, 10_000)
                texts = pa.array([view[b:e].tobytes() for b, e in zip(begin[at:at + 10_000], end[at:at + 10_000])],
                                 pa.binary())
                yield pa.RecordBatch.from_arrays([part.field("anchor"), part.field("content"), part.field("copies"), texts],
                                                 ["anchor", "content", "copies", "text"])
    return run


def _window_hashes(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                data, offsets = _binary(part.column("text"))
                hashes = RollingHash(data).all(span)
                counts = np.diff(offsets) - span + 1
                row = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(row)) for c in ("anchor", "content", "copies")),
                     pa.array(place.astype(np.int32)), pa.array(hashes[offsets[row] + place].view(np.int64))],
                    ["anchor", "content", "copies", "place", "hash"])
    return run


def _crowd_repeats(texts: DataFrame, span: int) -> DataFrame:
    """What the suffix arrays return, for anchors with too many different passages."""
    windows = stored(texts.mapInArrow(_window_hashes(span), "anchor long, content long, copies long, place int, hash long"),
                     "repeat-windows")
    holders = (windows.groupBy("anchor", "hash").agg(F.sum("copies").alias("holders")).filter("holders > 1"))
    found = join_per_key(windows, holders, ["anchor", "hash"], "holders", "content").filter("holders IS NOT NULL")
    place = F.struct(F.col("place").alias("first"), F.col("place").alias("last"))
    return (found.groupBy("anchor", "content").agg(F.first("copies").alias("copies"), F.collect_list(place).alias("spans")))


def _texts(docs: DataFrame, wanted: DataFrame, span: int) -> DataFrame:
    """(anchor, content, copies, text) of the wanted passages, each cut from one document that holds it."""
    passage = F.struct("at.start", "windows", "anchor", "content", "copies")
    per_doc = (wanted.groupBy(F.col("at.doc1").alias("doc1"), F.col("at.doc2").alias("doc2"))
               .agg(F.collect_list(passage).alias("wanted")))
    # Copies of a row share their key, and one of them is enough.
    return (docs.select("doc1", "doc2", "text").join(per_doc, ["doc1", "doc2"]).select("text", "wanted")
            .mapInArrow(_slices(span), "anchor long, content long, copies long, text binary"))


def repeated_stretches(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """(doc1, doc2, stretches): byte ranges to remove, for (doc1, doc2, text) rows that have any."""
    runs = stored(docs.mapInArrow(_passages_of(span), PASSAGES), "repeat-passages")
    anchors = runs.groupBy("anchor").agg(F.sum("anchors").alias("holders")).filter("holders > 1")
    runs = stored(join_per_key(runs, anchors, ["anchor"], "holders", "doc2").filter("holders IS NOT NULL"),
                  "repeat-candidates")
    texts = stored(runs.groupBy("anchor", "content").agg(
        F.first("windows").alias("windows"), F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("doc1", "doc2", "start")).alias("at")), "repeat-texts")
    crowded = stored(texts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWD).select("anchor"),
                     "repeat-crowds")
    small = F.broadcast(crowded) if small_table_bound(crowded, BROADCAST_ANCHORS) else crowded
    arrays = (_texts(docs, texts.join(small, "anchor", "left_anti"), span)
              .repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_suffix_arrays(span), REPEATS).filter(F.size("spans") > 0))
    repeats = stored(arrays, "repeat-spans")
    if not crowded.isEmpty():
        crowds = _crowd_repeats(_texts(docs, texts.join(small, "anchor", "left_semi"), span), span)
        repeats = repeats.unionByName(stored(crowds, "repeat-crowd-spans"))
    found = join_per_key(runs, repeats, ["anchor", "content"], "copies", "doc2").filter("spans IS NOT NULL")
    stretches = F.transform("spans", lambda s: F.struct((F.col("start") + s["first"]).alias("start"),
                                                        (F.col("start") + s["last"] + span).alias("end")))
    return (found.groupBy("doc1", "doc2").agg(F.flatten(F.collect_list(stretches)).alias("stretches")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their stretches, the number of bytes gone, and in how many runs."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, stretches in zip(batch.column("text"), batch.column("stretches")):
            data = text.as_buffer()
            if not stretches.is_valid:
                kept.append(data.to_pybytes())
                removed.append(0)
                spans.append(0)
                continue
            starts, ends = (stretches.values.field(name).to_numpy() for name in ("start", "end"))
            by_start = np.argsort(starts)
            starts, ends = starts[by_start], np.maximum.accumulate(ends[by_start])
            apart = np.flatnonzero(starts[1:] > ends[:-1])
            starts, ends = starts[np.append(0, apart + 1)], ends[np.append(apart, -1)]
            view = memoryview(data)
            kept.append(b"".join(view[a:b] for a, b in zip([0, *ends], [*starts, len(view)])))
            removed.append(int((ends - starts).sum()))
            spans.append(len(starts))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                          pa.array(spans, pa.int64())], ["row", "kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = (),
                    span: int = SPAN) -> DataFrame:
    """(row, kept, n_removed, n_spans) for every row of ``docs``.

    ``row`` is a struct of the id and the columns of ``keep``. ``kept`` has the text's
    UTF-8 bytes without every byte in a string of ``span`` bytes that starts elsewhere too, in
    the same text or another; a cut may fall inside a character. Nothing keeps a first
    copy. A null text counts as empty, and texts shorter than ``span`` stay whole. A row that occurs twice is a repeat of itself, whether or not it has an id.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keyed = docs.select(F.struct(id_col, *keep).alias("row"), text.alias("text"),
                        F.xxhash64(id_col).alias("doc1"), F.xxhash64(F.lit(1), id_col, text).alias("doc2"))
    stretches = repeated_stretches(keyed.select("doc1", "doc2", "text"), span)
    schema = keyed.select("row", F.col("text").alias("kept"), F.lit(0).cast("long").alias("n_removed"),
                          F.lit(0).cast("long").alias("n_spans")).schema
    return (keyed.join(stretches, ["doc1", "doc2"], "left").select("row", "text", "stretches").mapInArrow(_cut, schema))


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes before, bytes and stretches removed, and a digest of what stays."""
    out = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    size: Column = F.octet_length("kept") + F.col("n_removed")
    return out.select("row.doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
