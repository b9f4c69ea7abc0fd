"""Document fingerprints by a randomised edit embedding.

A pointer walks over the characters of a text.  At every time step it writes
what it points at and moves on or stays, as a random table shared by all texts
says for that step and character.  Two texts with a small edit distance write
mostly the same: after an edit the two walks soon meet again, so edit distance
becomes Hamming distance.  ``SYMBOLS`` steps of the walk, chosen by a shared
random ranking of steps, make the fingerprint; each is kept as one byte of a
hash over the characters at the pointer.

``likeness`` is the share of equal bytes, corrected for chance.  ``band_keys``
samples few positions per band: texts that share any band are candidates, and
``find_near`` verifies them by likeness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

SYMBOLS = 128
BANDS, BAND_SYMBOLS = 24, 3
MIN_LIKENESS = 0.5
#: The random table repeats after so many steps and folds characters to so many
#: kinds; both are powers of two.
PERIOD, KINDS = 512, 32
#: Characters hashed at each step; unrelated texts then agree only by chance.
WINDOW = 4


def _walk_table() -> list[int]:
    """At ``step * KINDS + kind``: the step, times KINDS, at which the pointer
    has left a character of that kind reached at that step."""
    moves = np.random.default_rng(23).random((PERIOD, KINDS)) < 0.5
    table = np.zeros((PERIOD, KINDS), dtype=np.int64)
    for kind in range(KINDS):
        steps = np.flatnonzero(moves[:, kind])
        ahead = np.searchsorted(steps, np.arange(PERIOD))
        table[:, kind] = (np.append(steps, steps[0] + PERIOD)[ahead] + 1) % PERIOD * KINDS
    return table.ravel().tolist()


class _Ranking:
    """Steps of the walk in a shared random order, cut to any length."""

    def __init__(self) -> None:
        self.steps = np.empty(0, dtype=np.int64)
        self.ranks = np.empty(0, dtype=np.uint64)
        self.upto = 0

    def first(self, length: int) -> np.ndarray:
        """The SYMBOLS lowest-ranked steps below ``length``, by rank."""
        while self.upto < length:
            # A step counts for some length only if few before it rank lower.
            steps = np.arange(self.upto, max(4 * SYMBOLS, 2 * self.upto))
            ranks = _mixed(steps.astype(np.uint64))
            limit = np.partition(self.ranks, SYMBOLS)[SYMBOLS] if len(self.ranks) > SYMBOLS else np.uint64(2**64 - 1)
            useful = ranks <= limit
            self.steps = np.concatenate((self.steps, steps[useful]))
            self.ranks = np.concatenate((self.ranks, ranks[useful]))
            self.upto = int(steps[-1]) + 1
        n = np.searchsorted(self.steps, length)
        return self.steps[:n][np.argsort(self.ranks[:n])[:SYMBOLS]]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


_table: list[int] = []
_ranking = _Ranking()


def fingerprint(text: str | None) -> str:
    """``<steps of the walk>:<two hex digits per sampled step>``; null is empty."""
    if not _table:
        _table.extend(_walk_table())
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(codes):
        return "0:"
    kinds = ((codes * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint8) & np.uint8(KINDS - 1)
    table, at = _table, 0
    left = np.array([at := table[at + kind] for kind in kinds.tobytes()], dtype=np.int32)
    stays = np.diff(left, prepend=np.int32(0)) // KINDS & (PERIOD - 1)
    stays[stays == 0] = PERIOD
    ends = np.cumsum(stays, dtype=np.int64)
    steps = _ranking.first(int(ends[-1]))
    pointer = np.searchsorted(ends, steps, side="right")
    seen = np.zeros(len(steps), dtype=np.uint64)
    for ahead in range(WINDOW):
        inside = pointer + ahead < len(codes)
        seen = _mixed(seen + np.where(inside, codes[np.where(inside, pointer + ahead, 0)], 0).astype(np.uint64))
    return f"{ends[-1]}:{(seen >> np.uint64(56)).astype(np.uint8).tobytes().hex()}"


def _parts(print_: str) -> tuple[int, np.ndarray]:
    length, _, symbols = print_.partition(":")
    return int(length), np.frombuffer(bytes.fromhex(symbols), dtype=np.uint8)


def likeness_of(a: str, b: str) -> float:
    """0 (unrelated) to 1 (equal) for two fingerprints."""
    if a == b:
        return 1.0
    (short, x), (long, y) = sorted((_parts(a), _parts(b)), key=lambda p: p[0])
    if not short:
        return 0.0
    # Of the longer walk's steps, those within the shorter one are sampled there too.
    both = _ranking.first(long) < short
    where = {step: i for i, step in enumerate(_ranking.first(short).tolist())}
    same = sum(x[where[step]] == symbol for step, symbol in zip(_ranking.first(long)[both].tolist(), y[both]))
    return float(max(0.0, (same / len(y) - 1 / 256) / (1 - 1 / 256)))


def bands_of(print_: str) -> list[int]:
    """Keys of the bands; similar texts probably share one."""
    length, symbols = _parts(print_)
    steps = _ranking.first(length).astype(np.uint64)
    band = (_mixed(steps + np.uint64(77)) % np.uint64(BANDS)).astype(np.int64)
    keys = []
    for number in range(BANDS):
        mine = np.flatnonzero(band == number)[:BAND_SYMBOLS]
        key = np.uint64(number)
        for i in mine:
            key = _mixed(np.array([key ^ (steps[i] << np.uint64(8)) ^ np.uint64(symbols[i])]))[0]
        if len(mine):
            keys.append(int(key.astype(np.int64)))
    return keys


@F.pandas_udf(StringType())
def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprint of a text column."""
    for part in texts:
        yield part.map(fingerprint)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns; null if either is."""
    return pd.Series([None if x is None or y is None else likeness_of(x, y) for x, y in zip(a, b)], dtype="float64")


@F.pandas_udf(ArrayType(LongType()))
def band_keys(prints: pd.Series) -> pd.Series:
    """Band keys of a fingerprint column."""
    return prints.map(bands_of)


def with_fingerprint(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text``, replacing a column of that name."""
    return documents.withColumn(name, fingerprints(F.col(text)))


def find_near(queries: DataFrame, documents: DataFrame, at_least: float = MIN_LIKENESS, doc_id: str = "doc_id") -> DataFrame:
    """(query_id, doc_id, likeness) for documents similar to given queries.

    Both tables have an id and a ``fingerprint``.  Documents that share a band
    with a query are candidates; all are verified.  The query's own id is left
    out.
    """
    banded = lambda df, name: df.select(F.col(doc_id).alias(name), F.col("fingerprint").alias(f"_{name}"), F.explode(band_keys("fingerprint")).alias("_band"))
    pairs = banded(queries, "query_id").join(banded(documents, "found_id"), "_band").where("query_id <> found_id").drop("_band").distinct()
    verified = pairs.withColumn("likeness", likeness("_query_id", "_found_id")).where(F.col("likeness") >= at_least)
    return verified.select("query_id", F.col("found_id").alias(doc_id), "likeness")


def compare_edits(documents: DataFrame, text: str, edited: str, following: str) -> DataFrame:
    """Fingerprint an edited text and hold it and the next document against ``text``.

    ``text`` and ``following`` name fingerprint columns, ``edited`` a text
    column.  Adds ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    done = with_fingerprint(documents, edited, "edited_fingerprint")
    return done.withColumns({"near_edited": likeness(text, "edited_fingerprint"), "near_next": likeness(text, following)})
