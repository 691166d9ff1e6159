"""Credentials in texts: patterns, and learned grammars for formats that they miss.

Patterns find assigned passwords and tokens, access keys and long hexadecimal strings.
Beside them, every long unbroken string is scored by two probabilistic automata, one of
credentials and one of harmless strings. Both are inferred from labelled examples: their
prefix tree's states merge wherever their statistics are compatible (the ALERGIA
method), which generalises the examples to formats. A string counts as a credential when
its format is much likelier under the first automaton.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcell.llm.tables import read_table

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
Span = tuple[str, int, int]

# The automata read character classes: digits, hexadecimal and other letters by case, and signs.
_CLASS = np.zeros(128, np.int8)
for _k, _chars in enumerate(("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ",
                             "+/=", "_-"), 1):
    _CLASS[[ord(c) for c in _chars]] = _k
N_CLASSES, END = 8, 0
# Least log-likelihood ratio per character for a credential.
MARGIN = 0.5


def labelled_strings(n: int = 60, seed: int = 11) -> list[tuple[str, int]]:
    """(string, 1 for a credential): ``n`` invented examples of each format, the same on every call."""
    rng = random.Random(seed)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    upper, mixed = lower.upper(), lower + lower.upper() + digits

    def some(chars, low, high=None):
        return "".join(rng.choices(chars, k=rng.randint(low, high or low)))

    def words(low, high):
        return ["".join(some("bcdfghjklmnprstvw", 1) + some("aeiou", 1) for _ in range(rng.randint(1, 4)))
                for _ in range(rng.randint(low, high))]

    credentials = [lambda: "AKIA" + some(upper + digits[2:8], 16), lambda: some(digits + "abcdef", 32),
                   lambda: some(digits + "abcdef", 40), lambda: some(digits + "abcdef", 64),
                   lambda: "ghp_" + some(mixed, 36), lambda: "sk_live_" + some(mixed, 24),
                   lambda: some(mixed + "+/", 40), lambda: some(mixed, 20, 32), lambda: some(mixed + "+/", 42) + "=="]
    harmless = [lambda: "_".join(words(3, 6)), lambda: "-".join(words(3, 7)), lambda: "".join(words(4, 8)),
                lambda: "/".join(words(3, 6)), lambda: "".join(w.capitalize() for w in words(3, 6)),
                lambda: "".join(words(5, 8)).upper(), lambda: some(digits, 16, 20), lambda: some("-=_", 1) * 30,
                lambda: "-".join([some(digits, 4), some(digits, 2), some(digits, 2), *words(2, 4)]),
                lambda: "".join(words(4, 6)).capitalize(), lambda: "_".join(words(2, 4)) + "_" + some(digits, 1, 4)]
    return [(make(), label) for label, makes in ((1, credentials), (0, harmless)) for make in makes for _ in range(n)]


@dataclass
class State:
    """A state of a prefix tree: how many strings pass, how many end here, and where each class leads."""

    passing: int = 0
    ending: int = 0
    to: dict[int, State] = field(default_factory=dict)
    taken: dict[int, int] = field(default_factory=dict)


def _classes(strings: list[str]) -> list[np.ndarray]:
    return [_CLASS[np.frombuffer(s.encode("ascii"), np.uint8)] for s in strings]


def _compatible(a: State, b: State, bound: float) -> bool:
    """Whether the strings from two states may come from one distribution (Hoeffding's bound)."""
    slack = bound * (a.passing ** -0.5 + b.passing ** -0.5)
    if abs(a.ending / a.passing - b.ending / b.passing) > slack:
        return False
    return all(abs(a.taken.get(c, 0) / a.passing - b.taken.get(c, 0) / b.passing) <= slack
               and (c not in a.to or c not in b.to or a.to[c] is b.to[c] or _compatible(a.to[c], b.to[c], bound))
               for c in a.taken.keys() | b.taken.keys())


def _fold(a: State, b: State) -> None:
    """Add the tree below ``b`` to the automaton at ``a``."""
    a.passing += b.passing
    a.ending += b.ending
    for c, n in b.taken.items():
        a.taken[c] = a.taken.get(c, 0) + n
        if c in a.to:
            _fold(a.to[c], b.to[c])
        else:
            a.to[c] = b.to[c]


@dataclass(frozen=True)
class Automaton:
    """Next states and log probabilities by state and class; class 0 ends a string. State 0 is unknown ground."""

    step: np.ndarray
    log: np.ndarray

    def likelihood(self, codes: np.ndarray) -> np.ndarray:
        """Log likelihood of each row of class codes, padded with zeros."""
        state, total = np.ones(len(codes), int), np.zeros(len(codes))
        done = np.zeros(len(codes), bool)
        for column in codes.T:
            total += np.where(done, 0, self.log[state, column])
            done |= column == END
            state = self.step[state, column]
        return total


def infer(strings: list[str], alpha: float = 0.05) -> Automaton:
    """Merge the compatible states of the strings' prefix tree, from the root outwards."""
    root = State()
    for codes in _classes(strings):
        state = root
        for c in codes.tolist():
            state.passing += 1
            state.taken[c] = state.taken.get(c, 0) + 1
            state = state.to.setdefault(c, State())
        state.passing += 1
        state.ending += 1
    bound = math.sqrt(0.5 * math.log(2 / alpha))
    kept = [root]
    while True:
        known = set(map(id, kept))
        edges = [(-s.to[c].passing, k, c) for k, s in enumerate(kept) for c in sorted(s.to) if id(s.to[c]) not in known]
        if not edges:
            break
        _, k, c = min(edges)
        new = kept[k].to[c]
        for state in kept:
            if _compatible(state, new, bound):
                kept[k].to[c] = state
                _fold(state, new)
                break
        else:
            kept.append(new)
    place = {id(s): k for k, s in enumerate(kept, 1)}
    step, log = np.zeros((len(kept) + 1, N_CLASSES), int), np.full((len(kept) + 1, N_CLASSES), -math.log(N_CLASSES) - 1)
    for k, state in enumerate(kept, 1):
        counts = np.array([state.ending, *(state.taken.get(c, 0) for c in range(1, N_CLASSES))]) + 0.2
        log[k] = np.log(counts / counts.sum())
        for c, target in state.to.items():
            step[k, c] = place[id(target)]
    return Automaton(step, log)


@dataclass(frozen=True)
class Formats:
    """The grammars of credentials and of harmless strings."""

    secret: Automaton
    plain: Automaton

    def scores(self, strings: list[str]) -> np.ndarray:
        """Log-likelihood ratio per character; above ``MARGIN`` a string looks like a credential."""
        out = np.zeros(len(strings))
        order = sorted(range(len(strings)), key=lambda k: len(strings[k]))
        at = 0
        while at < len(order):
            # Strings of like length share a table of about a million codes at most.
            some = order[at:at + 2000]
            while len(some) > 1 and len(some) * len(strings[some[-1]]) > 1_000_000:
                some = some[:len(some) // 2]
            codes = np.zeros((len(some), len(strings[some[-1]]) + 1), np.int8)
            for row, text in zip(codes, _classes([strings[k] for k in some])):
                row[:len(text)] = text
            ratio = self.secret.likelihood(codes) - self.plain.likelihood(codes)
            out[some] = ratio / [len(strings[k]) for k in some]
            at += len(some)
        return out


def learn_formats(labelled: Iterable[tuple[str, int]]) -> Formats:
    labelled = list(labelled)
    return Formats(*(infer([s for s, label in labelled if label == wanted]) for wanted in (1, 0)))


def pattern_spans(text: str) -> list[Span]:
    """Strict forms by start, then kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *found.span()) for found in _ASSIGN.finditer(text) if len(found[1]) >= 6]
    if "AKIA" in text:
        spans += [("access", *found.span()) for found in _ACCESS.finditer(text) if len(found[0]) >= 20]
    spans += [("hex", *found.span()) for found in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_spans(texts: pa.Array, formats: Formats) -> list[tuple[list[Span], list[Span]]]:
    """For each text, its pattern spans and the further strings whose format gives them away."""
    texts = pc.fill_null(texts, "")
    # A linear scan finds the texts that can hold anything at all.
    worth = pc.match_substring_regex(texts, "[:=]|[A-Za-z0-9+/_-]{16}").to_pylist()
    texts = texts.to_pylist()
    base = [pattern_spans(text) if w else [] for text, w in zip(texts, worth)]
    long = [[found.span() for found in _LONG.finditer(text)] if w else [] for text, w in zip(texts, worth)]
    strings = list({text[a:b] for text, spans in zip(texts, long) for a, b in spans})
    telling = {s for s, score in zip(strings, formats.scores(strings)) if score > MARGIN}
    out = []
    for text, known, spans in zip(texts, base, long):
        more = [(a, b) for a, b in spans if text[a:b] in telling]
        if more and known:
            taken = np.zeros(len(text) + 1, bool)
            for _, a, b in known:
                taken[a:b] = True
            more = [(a, b) for a, b in more if not taken[a:b].any()]
        out.append((known, [("format", a, b) for a, b in more]))
    return out


def _joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))


def with_secrets(docs: DataFrame, text_col: str = "text",
                 labelled: Iterable[tuple[str, int]] | None = None) -> DataFrame:
    """(row, found) for every row of ``docs``.

    ``row`` holds the input row; ``found`` has ``strict`` and ``spans``, lists like
    ``assign:3:28,hex:12:28`` in code points with the end exclusive: the pattern spans
    alone, and with the strings that the grammars add. Null and empty texts have none.
    """
    formats = learn_formats(labelled or labelled_strings())

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            spans = [s for at in range(0, len(texts), 500)
                     for s in find_spans(pa.array(texts.iloc[at:at + 500], pa.large_string(), from_pandas=True), formats)]
            yield pd.DataFrame({"strict": [_joined(base) for base, _ in spans],
                                "spans": [_joined(base + more) for base, more in spans]})

    return docs.select(F.struct("*").alias("row"),
                       F.pandas_udf(find, "strict string, spans string")(text_col).alias("found"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts and digest of the pattern spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = [F.regexp_count("found.strict", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return with_secrets(docs).select(
        F.col("row.doc_id").alias("doc_id"), *counts,
        F.sha2(F.encode("found.strict", "UTF-8"), 256).alias("base_sha256"), F.col("found.spans").alias("spans"))
