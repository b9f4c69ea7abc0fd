"""Exact dedup: find documents whose whole texts are identical.

Copies are combined in three steps, and every step groups by the full text, never
by a digest alone:

* within each input partition, before anything is shuffled;
* by digest and a salt taken from the partition, so that the copies of one very
  common text are merged by many tasks;
* over all salts, where at most ``SALTS`` rows of a text are left.

Documents then learn their group by digest, which needs no text.  Should texts
that differ share a digest, their documents are told apart by text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.sources.tables import read_table
from armada.staging import staged

SALTS = 32


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys, "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def text_groups(documents: DataFrame, digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """(digest, text, keep_id, group_size) for every distinct text."""
    rows = documents.select(
        digest(F.coalesce("text", F.lit(""))).alias("digest"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        (F.spark_partition_id() % SALTS).alias("salt"),
    )
    return _merged(_merged(rows, "digest", "salt").repartition("digest"), "digest")


def mark_copies(documents: DataFrame, digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``documents``.

    Of equal texts the row with the largest ``doc_id`` is kept.  Null text counts as
    empty.  Rows without id are kept only if no row with their text has one.  Rows
    that repeat the kept id with the same text are all marked as kept;
    :func:`drop_copies` leaves one of them.  Other columns are ignored.
    """
    groups = text_groups(documents, digest).groupBy("digest").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    groups = staged(groups, "text-groups")
    rows = documents.select("doc_id", digest(F.coalesce("text", F.lit(""))).alias("digest"))
    found = rows.join(groups.where("texts = 1").drop("texts"), "digest")
    shared = groups.where("texts > 1").select("digest")
    if not shared.isEmpty():
        texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", digest(F.col("text")))
        texts = texts.join(shared, "digest", "left_semi")
        found = found.unionByName(texts.join(text_groups(texts, digest), ["digest", "text"]).drop("text"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every distinct text, all columns unchanged.

    The row with the largest ``doc_id`` stays; null text counts as empty.
    """
    kept = mark_copies(documents).where("kept").select(F.struct("doc_id", "digest").alias("_kept")).distinct()
    keyed = documents.select(F.struct("*").alias("_row"), F.struct("doc_id", text_digest(F.coalesce("text", F.lit(""))).alias("digest")).alias("_kept"))
    return keyed.join(kept, "_kept", "left_semi").dropDuplicates(["_kept"]).select("_row.*")


def exact_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return mark_copies(read_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")
