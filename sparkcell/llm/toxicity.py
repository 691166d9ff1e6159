"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts to Latin
ones, digits that stand for letters to those letters. An Aho-Corasick automaton
then finds all lexicon entries in one pass; an entry counts where a word begins
with it, so inflected and compound forms match too. Hits inside an exception
phrase don't count. The weighted hits, divided by the text's length in words, go
through a logistic curve to a score from 0 to 1.

Entries, weights, exceptions and the curve are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcell.llm.tables import read_table, stored

# Letters of other scripts that look like Latin letters, and digits and signs read as letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
    "ԁ": "d", "һ": "h", "м": "m", "т": "t", "к": "k", "в": "b", "н": "h", "ο": "o", "α": "a", "ι": "i",
    "ν": "v", "ρ": "p", "τ": "t", "κ": "k", "ϲ": "c", "ı": "i", "ɡ": "g",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}
# Full-width forms of the printable ASCII letters lie at a fixed distance.
FOLDS = str.maketrans(LOOKALIKES | {chr(c + 0xFEE0): chr(c) for c in range(ord("a"), ord("z") + 1)})
# Harmless phrases around words that are often insults.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "stupid mistake")
WORDS = re.compile(r"[^\W_]+")
ENTRY_CHARS = range(3, 11)
THRESHOLD = 0.3


def folded(text: str) -> str:
    return text.lower().translate(FOLDS)


@dataclass(frozen=True)
class Lexicon:
    """Entries with weights, exception phrases, and the curve from density to score."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    slope: float = 0.0
    intercept: float = -4.0
    automaton: object = field(default=None, compare=False, repr=False)

    def ready(self) -> Lexicon:
        """The same lexicon with its automaton built; built on each worker, not sent there."""
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(folded(phrase), (len(phrase), None))
        found.make_automaton()
        return Lexicon(self.weights, self.exceptions, self.slope, self.intercept, found)

    def hits(self, text: str) -> list[tuple[int, float]]:
        """(start, weight) of each counted hit in a folded text."""
        hits, spared = [], []
        for end, (size, weight) in self.automaton.iter(text) if len(self.automaton) else ():
            start = end - size + 1
            if start and text[start - 1].isalnum():
                continue
            if weight is None:
                spared.append((start, end))
            else:
                hits.append((start, weight))
        if spared:
            covered = np.zeros(len(text) + 1, np.int32)
            for start, end in spared:
                covered[start] += 1
                covered[end + 1] -= 1
            covered = covered.cumsum()
            hits = [h for h in hits if not covered[h[0]]]
        return hits

    def density(self, text: str | None) -> float:
        """Weighted hits against the length of the text, on a logarithmic scale."""
        text = folded(text or "")
        hits = self.hits(text)
        if not hits:
            return 0.0
        return math.log1p(100 * sum(w for _, w in hits) / (20 + text.count(" ") + text.count("\n")))

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * density + self.intercept, -30, 30)))


def _word_starts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(start, toxic, n): in how many texts of a batch some word begins with ``start``."""
    for batch in batches:
        for toxic, texts in batch.groupby("toxic").text:
            found = Counter()
            for text in texts:
                found.update({w[:k] for w in set(WORDS.findall(folded(text or "")))
                              for k in ENTRY_CHARS if k <= len(w)})
            yield pd.DataFrame({"start": list(found), "toxic": toxic, "n": list(found.values())})


def _choose(found: pd.DataFrame, n_toxic: int, n_clean: int, max_entries: int) -> dict[str, float]:
    """The strongest word starts, none of which begins another, with their log odds.

    Among starts of about equal strength the longest is the most specific and comes first.
    """
    chosen: dict[str, float] = {}
    blocked: set[str] = set()
    odds = np.log((found.toxic + 0.5) / (n_toxic + 1)) - np.log((found.clean + 0.5) / (n_clean + 1))
    strength = found.toxic * odds * (1 + 0.02 * found.start.str.len())
    order = np.lexsort((found.start, -strength))
    for start, weight in zip(found.start.to_numpy()[order], odds.to_numpy()[order]):
        heads = {start[:k] for k in range(1, len(start) + 1)}
        if start not in blocked and not heads & chosen.keys():
            chosen[start] = float(weight)
            blocked |= heads
            if len(chosen) == max_entries:
                break
    return chosen


def _fit_curve(density: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression on one feature.

    ``share`` is the toxic share outside the sample, which holds more toxic rows.
    """
    x = np.stack([density, np.ones_like(density)], 1)
    odd = np.where(toxic == 1, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    w = np.array([0.0, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (odd * (p - toxic)) + 0.1 * np.array([w[0], 0.0])
        curve = (x * (odd * p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-3])
        w = w - np.linalg.solve(curve, slope)
    return float(w[0]), float(w[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", max_toxic: int = 2000, max_clean: int = 4000,
                  max_entries: int = 500, min_evidence: float = 12.0) -> Lexicon:
    """A lexicon from at most ``max_toxic`` and ``max_clean`` labelled documents.

    The sample takes the smallest id hashes of each label. A word start enters the
    lexicon if its documents are so one-sided that chance would rarely do it:
    ``min_evidence`` bounds -ln(toxic share) times its toxic documents, less ten times
    the clean ones. Without toxic labels the lexicon is empty and scores stay low.
    """
    named = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic")))
    counts = dict(named.groupBy("toxic").count().collect())
    if not counts.get(1):
        return Lexicon({})
    share = counts[1] / sum(counts.values())
    ids = [named.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(most)
           for toxic, most in ((1, max_toxic), (0, max_clean))]
    # At most max_toxic + max_clean ids, so the broadcast has a fixed bound.
    sample = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                    .join(F.broadcast(ids[0].unionByName(ids[1])), "id").select("toxic", "text"), "toxic-sample")
    size = dict(sample.groupBy("toxic").count().collect())
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)
    by_label = [F.coalesce(F.sum(F.when(F.col("toxic") == v, F.col("n"))), F.lit(0)).alias(name)
                for v, name in ((1, "toxic"), (0, "clean"))]
    rarity = -math.log((n_toxic + 0.5) / (n_toxic + n_clean + 1))
    evidence = F.col("toxic") * rarity - 10 * F.col("clean") * n_toxic / (n_toxic + n_clean + 1)
    found = (sample.mapInPandas(_word_starts, "start string, toxic int, n long")
             .groupBy("start").agg(*by_label).filter(evidence >= min_evidence)
             .orderBy(evidence.desc(), "start").limit(100 * max_entries).toPandas())
    lexicon = Lexicon(_choose(found, n_toxic, n_clean, max_entries))

    def densities(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = lexicon.ready()
        for batch in batches:
            yield pd.DataFrame({"toxic": batch.toxic, "density": [ready.density(t) for t in batch.text]})

    fitted = sample.mapInPandas(densities, "toxic int, density double").toPandas().sort_values(["toxic", "density"])
    slope, intercept = _fit_curve(fitted.density.to_numpy(), fitted.toxic.to_numpy(), share)
    return Lexicon(lexicon.weights, lexicon.exceptions, slope, intercept)


def scored(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """(row, score) for every row of ``docs``; a null or empty text scores as one without hits."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ready = lexicon.ready()
        for texts in batches:
            yield pd.Series(ready.score(np.array([ready.density(t) for t in texts])))

    return docs.select(F.struct("*").alias("row"), F.pandas_udf(score, "double")(text_col).alias("score"))


def held_out(id_col: str = "doc_id"):
    """Whether a document's label is kept for measuring, never for learning."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its score and the decision at the threshold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out())
    out = scored(docs, learn_lexicon(docs, labels))
    return out.select(F.col("row.doc_id").alias("doc_id"), F.coalesce(held_out("row.doc_id"), F.lit(False))
                      .alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
