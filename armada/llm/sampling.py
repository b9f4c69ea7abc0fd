"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_of_ids(labelled: DataFrame, label: str, per_label: int, at_most: int, doc_id: str = "doc_id") -> DataFrame:
    """At most ``per_label`` ids of each label and ``at_most`` in all.

    ``labelled`` has an id and a label per row; nulls are left out and repeated
    rows count once.  The choice depends on a hash of the id alone, so it is the
    same in every run.  Each label is first thinned to about twice the ids
    wanted, so that ranking never gathers a whole label in one task.  If there are
    more than ``at_most`` labels, the most frequent ones are sampled.
    """
    rows = labelled.select(doc_id, label).dropna().withColumn("_order", F.xxhash64(F.lit(29), F.col(doc_id)))
    sizes = rows.groupBy(label).agg(F.count("*").alias("_size")).orderBy(F.desc("_size"), label).limit(at_most)
    place = (F.col("_order") / 2.0**64 + 0.5) * F.col("_size")
    thinned = rows.join(F.broadcast(sizes), label).where(place <= 2 * per_label + 50).select(doc_id, label, "_order").distinct()
    ranked = thinned.withColumn("_rank", F.row_number().over(Window.partitionBy(label).orderBy("_order", doc_id)))
    return ranked.where(F.col("_rank") <= per_label).orderBy("_rank", "_order").limit(at_most).select(doc_id, label)


def sample_in_proportion(labelled: DataFrame, label: str, at_most: int, doc_id: str = "doc_id") -> DataFrame:
    """At most ``at_most`` ids with their labels, in which every label keeps its share.

    Nulls are left out and repeated rows count once.  The choice depends on a
    hash of the id alone.  Rows are first thinned to about twice the ids wanted,
    so that few reach the task that sorts them.
    """
    rows = labelled.select(doc_id, label).dropna().distinct().withColumn("_order", F.xxhash64(F.lit(29), F.col(doc_id)))
    place = (F.col("_order") / 2.0**64 + 0.5) * F.col("_size")
    thinned = rows.crossJoin(F.broadcast(rows.agg(F.count("*").alias("_size")))).where(place <= 2 * at_most + 50)
    return thinned.orderBy("_order", doc_id, label).limit(at_most).select(doc_id, label)


def sampled_texts(documents: DataFrame, sample: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Texts of the sampled ids with their labels, one row for each.

    The sample is broadcast: its rows are bounded.  Of several texts
    with one id the least is taken.
    """
    found = documents.select(doc_id, "text").join(F.broadcast(sample), doc_id)
    return found.groupBy(*sample.columns).agg(F.min("text").alias("text"))
