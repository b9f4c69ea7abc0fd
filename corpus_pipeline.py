"""Training corpus pipeline: from raw documents to sampled token ids.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
the columns of ``documents``; the last returns token ids.  ``run`` writes every
stage's result to the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.llm import language_id, line_dedup, mixing, ngram_join, sentencepiece_codec
from armada.session import apply_recommended_conf
from armada.sources.tables import read_table
from armada.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and name the language of those that lack it.

    If no document has a language to learn from, ``lang`` stays null.
    """
    apply_recommended_conf(spark)
    model = language_id.learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_language", language_id.language_of(F.col("text"), model)["lang_pred"])
    known = found.where(F.col("_language") != language_id.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "_language")).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many documents share; ``n_chars`` follows the text."""
    apply_recommended_conf(spark)
    kept = line_dedup.drop_repeated_lines(docs, counts=("_n_lines", "_n_dropped"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Documents without an id go by a hash of their text; of repeated rows one stays.
    Different texts with one id are documents of their own.
    """
    apply_recommended_conf(spark)
    keyed = docs.withColumns({"_digest": F.xxhash64("text"), "_key": F.coalesce("doc_id", F.xxhash64("text"))})
    row = F.xxhash64("_key", "_digest").alias("doc_id")
    classes = ngram_join.near_duplicates(keyed.select(row, "text")).select("doc_id", "component_id").distinct()
    named = keyed.select(row, "_key", "_digest").distinct().join(classes, "doc_id")
    first = named.groupBy("component_id").agg(F.min(F.struct("_key", "_digest")).alias("_first")).select("_first.*")
    return keyed.join(first, ["_key", "_digest"], "left_semi").dropDuplicates(["_key", "_digest"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until sources reach their target weights."""
    apply_recommended_conf(spark)
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, one sampled segmentation each."""
    apply_recommended_conf(spark)
    return sentencepiece_codec.encode_documents(docs, sentencepiece_codec.read_model())


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = staged(stage(spark, docs, folder), f"corpus-stage-{number}")
    return docs
