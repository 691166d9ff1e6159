"""Word shingles of many texts at once, as 64-bit hashes.

The UTF-8 bytes of a whole batch go through a few NumPy passes; there is no loop
over texts or words. Words are runs without ASCII white space, compared with A-Z in
lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Bytes hashed in one go; bounds the working memory, not the texts.
BLOCK = 1 << 21
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_random = np.random.default_rng(20_240_501)
_BYTE = _random.integers(0, 2 ** 63, 256, np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(0, 2 ** 63, SHINGLE_WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:n]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text starts in it, with the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in order, and each text's number of words."""
    data, offsets = _buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    space = _SPACE[data]
    border = np.ones(len(data) + 1, bool)
    border[1:-1] = space[:-1]
    border[offsets] = True
    starts = np.flatnonzero(~space & border[:-1])
    border[:-1] = space
    border[offsets] = True
    ends = np.flatnonzero(~space & border[1:]) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    hashes = np.empty(len(starts), np.uint64)
    inverse = pow(_BASE, -1, 2 ** 64)
    word = 0
    while word < len(starts):
        upto = max(word + 1, int(np.searchsorted(ends, starts[word] + BLOCK, "right")))
        low, high = starts[word], ends[upto - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE[data[low:high]] * _powers(_BASE, high - low), out=sums[1:])
        first, last = starts[word:upto] - low, ends[word:upto] - low
        hashes[word:upto] = (sums[last] - sums[first]) * _powers(inverse, high - low)[first]
        word = upto
    return _mixed(hashes), counts


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of each text's distinct shingles, ordered by both.

    A shingle is five words in a row. A text with fewer words has its whole sequence
    as its only one, and a text without words none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), counts)
    left = ends[text] - np.arange(len(words)) if len(words) else np.zeros(0, np.int64)
    begins = (left >= SHINGLE_WORDS) | (left == counts[text])
    at, left = np.flatnonzero(begins), left[begins]
    sums = np.minimum(left, SHINGLE_WORDS).astype(np.uint64) * _PLACE[SHINGLE_WORDS]
    for k in range(SHINGLE_WORDS):
        has = left > k
        sums[has] += words[at[has] + k] * _PLACE[k]
    text, sums = text[at], _mixed(sums)
    order = np.lexsort((sums, text))
    text, sums = text[order], sums[order]
    new = np.ones(len(sums), bool)
    new[1:] = (sums[1:] != sums[:-1]) | (text[1:] != text[:-1])
    return text[new], sums[new]


def portions(batch: pa.RecordBatch, text_col: str, most_bytes: int = 4_000_000,
             most_rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most_bytes`` of text each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False),
                      dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = min(max(start + 1, int(np.searchsorted(sizes, before + most_bytes, "right"))), start + most_rows)
        yield batch.slice(start, end - start)
        start = end
