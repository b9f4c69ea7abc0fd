"""Language identification with string kernels.

A text is the set of its character n-grams of lengths 1 to 4 (blended spectrum,
presence only), taken over letters with everything else as one kind of gap.
The kernel of two texts is the number of n-grams they share over the geometric
mean of their set sizes.  A sample of labelled texts is mapped to Nyström
features of a few landmark texts, and one ridge regression per language is
fitted on them.  As the kernel is a scalar product, landmarks and regression
weights fold into one matrix, and a batch of texts is scored by one product.

Texts are read whole.  A long text would hold most n-grams of any language, so it is
scored in pieces that cover all of it, and the mean of their scores counts.  Only the fit is bounded: ``per_language`` sampled texts
of each language and ``MAX_SAMPLE`` in all.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.llm.sampling import sample_of_ids, sampled_texts
from armada.sources.tables import read_table

SLOTS = 1 << 15
LONGEST = 4
PIECE_CHARS = 4_000
PER_LANGUAGE = 400
MAX_SAMPLE = 8_000
LANDMARKS = 240
RIDGE = 1e-3
UNDETERMINED = "und"
SCORED_AT_ONCE = 128

_is_letter: np.ndarray | None = None


def ngram_slots(text: str | None) -> np.ndarray | None:
    """Slots of the text's hashed n-grams as flags; None without any letter."""
    global _is_letter
    if _is_letter is None:
        _is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _is_letter[codes]
    if not letters.any():
        return None
    codes = np.where(letters, codes, 32).astype(np.uint64)
    flags = np.zeros(SLOTS, dtype=bool)
    rolled = np.zeros(len(codes), dtype=np.uint64)
    for n in range(min(LONGEST, len(codes))):
        rolled = rolled[: len(codes) - n] * np.uint64(0x100000001B3) + codes[n:] + np.uint64(n)
        flags[(rolled * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)] = True
    return flags


def pieces(text: str | None) -> Iterator[str]:
    """Parts of about equal length, at most PIECE_CHARS, that share no n-gram and miss none."""
    text = text or ""
    size = -(-len(text) // max(1, -(-len(text) // PIECE_CHARS))) or 1
    return (text[at : at + size + LONGEST - 1] for at in range(0, len(text), size))


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, for every n-gram slot, its weight for each of them."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def score(self, texts: Iterator[str | None]) -> tuple[list[str], list[float]]:
        """Best language and its score for every text; UNDETERMINED without any letter."""
        texts = list(texts)
        total, scored = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        found = ((at, flags) for at, text in enumerate(texts) for piece in pieces(text) if (flags := ngram_slots(piece)) is not None)
        while part := list(itertools.islice(found, SCORED_AT_ONCE)):
            owners, sets = np.array([at for at, _ in part]), np.array([flags for _, flags in part], dtype=np.float32)
            np.add.at(total, owners, sets @ self.weights / np.sqrt(sets.sum(axis=1))[:, None])
            np.add.at(scored, owners, 1)
        best = total.argmax(axis=1)
        scores = np.clip(total.max(axis=1) / np.maximum(scored, 1), 0, 1)
        return [self.languages[b] if n else UNDETERMINED for b, n in zip(best, scored)], (scores * (scored > 0)).tolist()


def _unit_rows(bits: np.ndarray) -> np.ndarray:
    sets = np.unpackbits(bits, axis=1).astype(np.float32)
    return sets / np.sqrt(sets.sum(axis=1))[:, None]


def fit(bits: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fit the one-versus-rest regressions on n-gram sets (rows of packed flags)."""
    languages = tuple(sorted(set(labels)))
    marks = _unit_rows(bits[np.random.default_rng(5).permutation(len(bits))[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    solid = values > 1e-6 * values.max()
    to_features = vectors[:, solid] / np.sqrt(values[solid])
    kernel = [_unit_rows(bits[at : at + SCORED_AT_ONCE]) @ marks.T for at in range(0, len(bits), SCORED_AT_ONCE)]
    features = np.concatenate(kernel) @ to_features
    targets = np.array([[1.0 if y == language else 0.0 for language in languages] for y in labels])
    normal = features.T @ features + ridge * len(bits) * np.eye(features.shape[1])
    weights = marks.T @ (to_features @ np.linalg.solve(normal, features.T @ targets))
    return LanguageModel(languages, weights.astype(np.float32))


def learn_languages(documents: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; None without any."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang.as_py(), ngram_slots(piece)) for lang, text in zip(batch["lang"], batch["text"]) for piece in pieces(text.as_py())]
            found = [(lang, np.packbits(flags).tobytes()) for lang, flags in found if flags is not None]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([x for x, _ in found], pa.string()), "bits": pa.array([x for _, x in found], pa.binary())})

    sample = sample_of_ids(documents, "lang", per_language, MAX_SAMPLE)
    rows = sampled_texts(documents, sample).select("lang", "text").mapInArrow(features, "lang string, bits binary").collect()
    if not rows:
        return None
    rows.sort()
    bits = np.frombuffer(b"".join(r.bits for r in rows), dtype=np.uint8).reshape(len(rows), -1)
    return fit(bits, [r.lang for r in rows])


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text, as a struct.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if there was nothing to learn from.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = model.score(texts)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    # Spark would run a deterministic function once for a filter on its result and again for the result.
    return predict.asNondeterministic()(text)


def with_language(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; see :func:`language_of`."""
    found = documents.withColumn("_found", language_of(F.col(text), model))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def held_out(doc_id: str, folds: int, fold: int):
    """Whether a row belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of the fit."""
    documents = read_table(spark, folder, "documents")
    model = learn_languages(documents.where(~held_out("doc_id", 4, 2)))
    scored = with_language(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
