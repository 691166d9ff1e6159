"""Token ids of a corpus as flat binary files, for training jobs that map them into memory.

Each part ``part-00000`` of a folder has three files, little-endian throughout:

* ``.ids``      all token ids of its documents, one after the other; unsigned, of 16 bits if
                 the vocabulary allows it, else 32
* ``.offsets``  where each document starts in that file, in ids, and the end; unsigned 64-bit
* ``.docs``     the documents' ids, signed 64-bit (the smallest value stands for null)

Documents are in ascending id order over all parts. A part's place in the whole
sequence of ids is the sum of the sizes of the parts before it.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkcell.llm.tables import read_table
from sparkcell.session import ensure_package, scratch_path

NULL_ID = np.iinfo(np.int64).min
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
# Signs that byte-level BPE never merges with a word before them.
SIGNS = ",.;:!?\"#%&*$"
LINE_END = re.compile(r"(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")


def _parts(piece: str) -> list[str]:
    """A piece after a space, cut before closing signs and around single line ends."""
    if "\n" in piece:
        return LINE_END.split(" " + piece)
    word = piece.rstrip(SIGNS)
    if len(word) < len(piece) and word[-1:].isalnum():
        return [" " + word, piece[len(word):]]
    return [" " + piece]


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    Byte-level BPE never merges across a space that starts a word, so a text may be
    cut there; the library encodes the pieces. Added tokens such as ``<|endoftext|>`` may
    take in the white space and words around them, so texts that hold one stay whole.
    ``most`` bounds the remembered pieces, which are only a saving: forgotten ones are
    encoded again.
    """

    def __init__(self, tokenizer_json: str, most: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Lists of strings by the million hold no cycles; looking for some takes a sixth of the time.
        gc.set_threshold(10_000_000)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added)) if added else None
        self.code = "H" if self.tokenizer.get_vocab_size() <= 2 ** 16 else "I"
        self.most = most
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> Iterator[bytes]:
        for encoding in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False):
            yield array(self.code, encoding.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The texts' ids as bytes, 16 bits each if the vocabulary allows it, else 32."""
        cut = [[text] if self.added and self.added.search(text) else text.split(" ") for text in texts]
        heads = [pieces.pop(0) for pieces in cut]
        found = set(chain.from_iterable(cut))
        if odd := {piece for piece in found if not piece or piece[0].isspace()}:
            # Only the last of several spaces starts a word.
            for k, text in enumerate(texts):
                if not odd.isdisjoint(cut[k]):
                    heads[k], *cut[k] = SPACE_BEFORE_WORD.split(text)
                    found.update(cut[k])
        if len(self.known) > self.most:
            self.known.clear()
        if len(self.words) > self.most:
            self.words.clear()
        # A new piece is often a known word with another sign or line end.
        new = {piece: _parts(piece) for piece in found - odd if piece not in self.known}
        words = list(set(chain.from_iterable(new.values())) - self.words.keys())
        self.words.update(zip(words, self._ids(words)))
        for piece, parts in new.items():
            self.known[piece] = b"".join(map(self.words.__getitem__, parts))
        return [head + b"".join(map(self.known.__getitem__, pieces))
                for head, pieces in zip(self._ids(heads), cut)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that they share the known pieces."""
    return PieceEncoder(tokenizer_json)


def _slices(texts: Iterable[str], most: int = 1_000_000) -> Iterator[list[str]]:
    """Runs of texts with about ``most`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The store that holds ``folder``, and the folder's path there; local files are mapped into memory."""
    if "://" not in folder and not folder.startswith("file:"):
        folder = Path(folder).absolute().as_uri()
    store, path = pafs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1)
                                           if re.match("file:/[^/]", folder) else folder)
    return (pafs.LocalFileSystem(use_mmap=True) if isinstance(store, pafs.LocalFileSystem) else store), path


def _encoded(tokenizer_json: str, end_id: int, bounds: list[int]) -> Callable:
    """Turns (id, text) rows into (part, id, ids) rows; ``bounds`` are the last ids of all parts but one."""
    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_json)
        end = array(encoder.code, [end_id]).tobytes()
        for batch in batches:
            part = np.searchsorted(bounds, batch.id.fillna(NULL_ID).to_numpy(np.int64))
            ids = [x + end for texts in _slices(batch.text) for x in encoder.encode(texts)]
            yield pd.DataFrame({"part": part, "id": batch.id, "ids": ids})
    return encode


def _writer(folder: str, width: int) -> Callable:
    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _file_system(folder)
        task = TaskContext.get()
        part = f"part-{task.partitionId():05d}"
        own = f"{path}/_attempt-{task.taskAttemptId()}-{part}"
        n_docs = n_ids = 0
        # Each attempt writes files of its own and renames whole ones, so a task may run twice.
        with (store.open_output_stream(f"{own}.ids") as ids, store.open_output_stream(f"{own}.offsets") as offsets,
              store.open_output_stream(f"{own}.docs") as docs):
            offsets.write(np.zeros(1, "<u8").tobytes())
            for batch in batches:
                docs.write(batch.id.fillna(NULL_ID).to_numpy("<i8").tobytes())
                ends = n_ids + np.cumsum([len(x) // width for x in batch.ids])
                for x in batch.ids:
                    ids.write(np.frombuffer(x, f"=u{width}").astype(f"<u{width}", copy=False))
                offsets.write(ends.astype("<u8").tobytes())
                n_docs, n_ids = n_docs + len(batch), int(ends[-1])
        for kind in ("ids", "offsets", "docs"):
            store.move(f"{own}.{kind}", f"{path}/{part}.{kind}")
        yield pd.DataFrame({"part": [part], "n_docs": [n_docs], "n_ids": [n_ids]})
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Encode every text and write the files; returns (part, width, n_docs, n_ids, base).

    Each document is followed by ``end_id``; a null text counts as empty. Null document
    ids come first, and rows with equal ids lie side by side. ``width`` is the size of an
    id in bytes and ``base`` the number of ids in the parts before. ``folder`` must be
    storage that all executors share.
    """
    spark = docs.sparkSession
    ensure_package(spark)
    store, path = _file_system(folder)
    store.create_dir(path)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Parts are ranges of ids. Their bounds come from the ids alone, so that texts are encoded once.
    bounds = rows.select(F.percentile_approx("id", [k / n for k in range(1, n)] or [1.0], F.lit(10 * n))).first()[0]
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    width = array(PieceEncoder(tokenizer_json).code).itemsize
    parts = (rows.mapInPandas(_encoded(tokenizer_json, end_id, sorted(set(bounds or []))), "part int, id long, ids binary")
             .repartitionById(n + 1, F.col("part")).sortWithinPartitions("id", "ids")
             .mapInPandas(_writer(folder, width), "part string, n_docs long, n_ids long"))
    # One short row per file comes back; the ids stay in the files.
    found = sorted(map(tuple, parts.collect()))
    bases = accumulate((ids for *_, ids in found), initial=0)
    return spark.createDataFrame([(part, width, docs, ids, base) for (part, docs, ids), base in zip(found, bases)],
                                 "part string, width int, n_docs long, n_ids long, base long")


def read_documents(parts: DataFrame, folder: str, schema: str,
                   describe: Callable[[np.ndarray], tuple]) -> DataFrame:
    """(doc_id, start, n_tokens, ...) of every document in the files.

    ``start`` counts the ids of all documents before it; ``describe`` turns a document's
    ids into the further columns named in ``schema``.
    """
    names = [column.split()[0] for column in schema.split(",")]

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _file_system(folder)
        for part, width, base in chain.from_iterable(zip(b.part, b.width, b.base) for b in batches):
            with (store.open_input_file(f"{path}/{part}.ids") as ids_file,
                  store.open_input_file(f"{path}/{part}.offsets") as offsets_file,
                  store.open_input_file(f"{path}/{part}.docs") as docs_file):
                ids = np.frombuffer(ids_file.read_buffer(), f"<u{width}")
                offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
                docs = np.frombuffer(docs_file.read_buffer(), "<i8")
                for at in range(0, len(docs), 10_000):
                    ends = offsets[at:at + 10_001]
                    more = zip(*(describe(ids[a:b]) for a, b in zip(ends, ends[1:])))
                    own = docs[at:at + 10_000]
                    yield pd.DataFrame({"doc_id": pd.Series(own, dtype="Int64").mask(own == NULL_ID),
                                        "start": base + ends[:-1], "n_tokens": np.diff(ends),
                                        **dict(zip(names, more))})

    n = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (parts.select("part", "width", "base").repartition(n)
            .mapInPandas(read, f"doc_id long, start long, n_tokens long, {schema}"))


def token_file_report(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document, read back from the files: its place, its number of ids and their checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = scratch_path(spark, "token-ids")
    parts = write_token_files(read_table(spark, folder, "documents"), out, tokenizer_file)
    return read_documents(parts, out, "ids_crc32 long", lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),))
