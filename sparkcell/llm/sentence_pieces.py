"""SentencePiece ids of texts, and texts from ids.

The model is a byte-pair one: pieces merge in the order of their scores, and a text's
ids are the one path through its lattice of pieces on which the merge order allows all
neighbours. That path has a forward form: the last piece of every prefix depends on
that prefix alone. So the distinct marked words of a batch are sorted, which is a
depth-first walk of their trie, and each word goes on from the forward states of the
prefix that it shares with the word before.

Ids equal those of the ``sentencepiece`` library, characters outside the vocabulary
included (they become bytes).
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from sparkcell.llm.shingles import portions
from sparkcell.llm.tables import read_table

MARK = "▁"
# A word with the spaces before it; a line end merges with nothing and stands alone.
MARKED = re.compile(rf"\n|{MARK}*[^{MARK}\n]+|{MARK}+")
Spine = list[tuple[int, str]]


class PieceModel:
    """Encoding and decoding with one model file's pieces.

    ``most`` bounds the words whose ids are remembered between batches. Forgotten
    words are encoded again, so the bound changes no result.
    """

    def __init__(self, model: bytes, most: int = 300_000):
        pieces = SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        names = pieces.id_to_piece(list(range(size)))
        special = [pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) for i in range(size)]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        if any("\n" in name for name in self.ids):
            raise ValueError("the model has pieces across line ends")
        self.byte_ids = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Equal scores are equal ranks: among those, the leftmost pair merges first.
        ranks = {s: r for r, s in enumerate(sorted({pieces.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.rank = {name: ranks[pieces.get_score(i)] for name, i in self.ids.items()}
        self.endings = {name[k:] for name in self.ids for k in range(len(name))}
        self.bytes_of = [b"" if special[i] else name.replace(MARK, " ").encode() for i, name in enumerate(names)]
        for value, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([value])
        self.most = most
        self.known: dict[str, bytes] = {}
        self.spines: dict[str, tuple[Spine, Spine] | None] = {}
        self.allowed: dict[tuple[str, str], bool] = {}

    def _spines(self, piece: str) -> tuple[Spine, Spine] | None:
        """How the last and the first symbol of a piece grow while it merges, and at which ranks.

        None if merging its characters gives other pieces. A merge that waits for a
        later-ranked one happens right after it, so ranks never fall along a spine.
        """
        symbols, now = list(piece), 0
        last, first = [(0, symbols[-1])], [(0, symbols[0])]
        while len(symbols) > 1:
            pairs = [(self.rank[a + b], k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.rank]
            if not pairs:
                return None
            rank, k = min(pairs)
            now = max(now, rank)
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
            if k == len(symbols) - 1:
                last.append((now, symbols[-1]))
            if k == 0:
                first.append((now, symbols[0]))
        return last, first

    def _grown(self, piece: str) -> tuple[Spine, Spine] | None:
        if piece not in self.spines:
            self.spines[piece] = self._spines(piece)
        return self.spines[piece]

    def _neighbours(self, left: str, right: str) -> bool:
        """Whether no merge across the border comes before the symbols beside it have grown."""
        ends, starts = self._grown(left)[0], self._grown(right)[1]
        i = j = 0
        while True:
            across = self.rank.get(ends[i][1] + starts[j][1])
            grow_left = ends[i + 1][0] if i + 1 < len(ends) else None
            grow_right = starts[j + 1][0] if j + 1 < len(starts) else None
            left_next = grow_left is not None and (grow_right is None or grow_left <= grow_right)
            if across is not None:
                # On equal ranks the pair further left merges first.
                waits = across >= grow_left if left_next else grow_right is not None and across > grow_right
                if not waits:
                    return False
            if left_next:
                i += 1
            elif grow_right is not None:
                j += 1
            else:
                return True

    def _last_piece(self, word: str, end: int, path: list[tuple[str | None, int]]) -> tuple[str | None, int]:
        """The last piece of ``word[:end]`` and where it starts, given those of all shorter prefixes."""
        start = end - 1
        while start >= 0 and (piece := word[start:end]) in self.endings:
            if piece in self.ids and self._grown(piece):
                before = path[start][0]
                if before is None:
                    return piece, start
                pair = before, piece
                if pair not in self.allowed:
                    self.allowed[pair] = self._neighbours(before, piece)
                if self.allowed[pair]:
                    return piece, start
            start -= 1
        return None, end - 1

    def learn(self, words: Iterable[str]) -> None:
        """Find the ids of new words, shared prefixes once."""
        if len(self.known) > self.most:
            self.known.clear()
        if len(self.allowed) > self.most:
            self.allowed.clear()
        before, path = "", [(None, 0)]
        for word in sorted(set(words) - self.known.keys()):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                path.append(self._last_piece(word, end, path))
            ids, at = [], len(word)
            while at:
                piece, start = path[at]
                ids.extend([self.ids[piece]] if piece else
                           [self.byte_ids[b] for b in reversed(word[start:at].encode("utf-8", "replace"))])
                at = start
            self.known[word] = array("i", reversed(ids)).tobytes()
            before = word

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as 32-bit integers in machine order."""
        cut = [MARKED.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        self.learn(chain.from_iterable(cut))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, without the space that encoding put before it."""
        return b"".join([self.bytes_of[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def encoded(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids",
            check_col: str | None = None) -> DataFrame:
    """``docs`` with the ids of each text; a null text has null ids, an empty one none.

    ``check_col`` names a further column that says whether decoding the ids gives the
    text back. It does unless a text holds the mark U+2581 itself, which stands for a
    space. A column already named like a new one is replaced.
    """
    model_bytes = Path(model_file).read_bytes()
    kept = [f for f in docs.schema.fields if f.name not in (ids_col, check_col)]
    schema = StructType([*kept]).add(ids_col, ArrayType(IntegerType()))
    if check_col:
        schema = schema.add(check_col, "boolean")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_bytes)
        for batch in batches:
            # Few texts at a time, so that memory stays small when texts are long.
            for part in portions(batch, text_col, 2_000_000):
                texts = part.column(text_col)
                strings = texts.to_pylist()
                coded = model.encode([t or "" for t in strings])
                ends = np.cumsum([0] + [len(c) // 4 for c in coded], dtype=np.int32)
                ids = np.frombuffer(b"".join(coded), np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids), mask=pc.is_null(texts))
                columns = [part.column(f.name) for f in kept] + [lists]
                if check_col:
                    columns.append(pa.array([None if t is None else model.decode(ids[a:b].tolist()) == t
                                             for t, a, b in zip(strings, ends, ends[1:])], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(encode, schema)


def decoded(docs: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text of each list of ids in ``text_col``; null ids have a null text."""
    model_bytes = Path(model_file).read_bytes()
    kept = [f for f in docs.schema.fields if f.name != text_col]
    schema = StructType([*kept]).add(text_col, "string")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_bytes)
        for batch in batches:
            texts = [None if ids is None else model.decode(ids) for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())],
                                             schema.names)

    return docs.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(decode, schema)


def piece_report(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Per document: its piece ids, their number, and whether they decode to its text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = encoded(docs, model_file, check_col="decodes")
    return out.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "decodes")
