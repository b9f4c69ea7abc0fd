"""Quality classifier: gradient-boosted trees over document statistics.

The statistics are counts over the whole text (kinds of characters, word and
line lengths, repetition).  Trees of equal depth are grown on histograms of
binned values with logistic loss and stored as flat arrays, so that a batch of
documents walks all trees at once.  The fit takes at most ``MAX_SAMPLE``
labelled documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from armada.llm.language_id import held_out
from armada.llm.sampling import sample_in_proportion, sampled_texts
from armada.llm.shingles import word_hashes
from armada.sources.tables import read_table

MAX_SAMPLE = 20_000
THRESHOLD = 0.3
TREES, DEPTH, BINS, RATE = 60, 4, 48, 0.2

_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".,;:'\"-()?", "!", "|", "#$%&*+/<=>@[\\]^_`{}~")
_BYTE_KIND = np.full(256, len(_KINDS))
for _number, _characters in enumerate(_KINDS):
    _BYTE_KIND[list(_characters.encode())] = _number
N_STATISTICS = len(_KINDS) + 11


def statistics(text: str | None) -> np.ndarray:
    """Numbers that describe a whole text; all zero for null or empty text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    out = np.zeros(N_STATISTICS, dtype=np.float32)
    if not len(data):
        return out
    counts = np.bincount(data, minlength=256)
    kinds = np.bincount(_BYTE_KIND, weights=counts, minlength=len(_KINDS) + 1)
    used = counts[counts > 0] / len(data)
    out[: len(kinds)] = kinds / len(data)
    with np.errstate(over="ignore"):
        starts, words = word_hashes(data)
    n = max(1, len(words))
    repeats = np.unique(words, return_counts=True)[1] if len(words) else np.zeros(1)
    out[len(kinds) :] = (
        np.log1p(len(data)),
        -(used * np.log2(used)).sum(),
        np.log1p(len(words)),
        len(data) / n,
        np.diff(starts).max(initial=0),
        len(repeats) / n,
        repeats.max() / n,
        (words[1:] == words[:-1]).sum() / n,
        kinds[1] / max(1, kinds[0] + kinds[1]),
        len(data) / (1 + counts[10]),
    )
    return out


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: split feature and value per inner node, and leaves."""

    base: float
    features: np.ndarray
    values: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        tree = np.arange(len(self.features))[None, :]
        at = np.zeros((len(rows), len(self.features)), dtype=np.int64)
        lines = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            at = 2 * at + 1 + (rows[lines, self.features[tree, at]] > self.values[tree, at])
        total = self.base + self.leaves[tree, at - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost ``TREES`` trees on rows of statistics with labels 0 and 1."""
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1])).astype(np.float32) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(width)], axis=1)
    share = min(1 - 1e-3, max(1e-3, labels.mean()))
    base = float(np.log(share / (1 - share)))
    total = np.full(n, base)
    features = np.zeros((TREES, 2**DEPTH - 1), dtype=np.int64)
    values = np.full((TREES, 2**DEPTH - 1), np.inf, dtype=np.float32)
    leaves = np.zeros((TREES, 2**DEPTH))
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        at = np.zeros(n, dtype=np.int64)
        for level in range(DEPTH):
            nodes, first = 2**level, 2**level - 1
            best = np.full(nodes, 1e-6)
            for f in range(width):
                key = (at - first) * BINS + binned[:, f]
                g = np.bincount(key, slope, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
                h = np.bincount(key, curve, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, : len(edges[f])]
                cut = gain.argmax(axis=1)
                for node in np.flatnonzero(gain[np.arange(nodes), cut] > best):
                    best[node] = gain[node, cut[node]]
                    features[tree, first + node], values[tree, first + node] = f, edges[f][cut[node]]
            at = 2 * at + 1 + (rows[np.arange(n), features[tree, at]] > values[tree, at])
        at -= 2**DEPTH - 1
        leaves[tree] = RATE * np.bincount(at, slope, 2**DEPTH) / (np.bincount(at, curve, 2**DEPTH) + 1)
        total += leaves[tree, at]
    return Trees(base, features, values, leaves)


def learn_quality(documents: DataFrame, labels: DataFrame, at_most: int = MAX_SAMPLE) -> Trees | None:
    """Learn from labelled documents; None if there are none.

    The sample keeps the share of good documents, so that scores mean the same
    for tables of every size.
    """

    @F.pandas_udf(ArrayType(FloatType()))
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: statistics(t).tolist(), na_action=None)

    sample = sample_in_proportion(labels, "quality", at_most)
    rows = sampled_texts(documents, sample).select("doc_id", "quality", measure("text").alias("numbers")).collect()
    if not rows:
        return None
    rows.sort()
    return fit(np.array([r.numbers for r in rows], dtype=np.float32), np.array([float(r.quality == 1) for r in rows]))


def with_quality(documents: DataFrame, trees: Trees | None, text: str = "text") -> DataFrame:
    """Add ``score``, the chance that a text is good, to every row.

    Null text counts as empty.  Without a model every score is 0.5.
    """
    if trees is None:
        return documents.withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(trees.predict(np.array([statistics(t) for t in texts]).reshape(len(texts), N_STATISTICS)))

    return documents.withColumn("score", score(F.col(text)))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth is held out of the fit."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id", 5, 0))
    scored = with_quality(documents, learn_quality(documents, labels))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
