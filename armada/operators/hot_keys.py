"""Joins of many rows to a lookup table when a few keys hold most of the rows.

A join by key sends all rows of a key to one task.  Rows of hot keys are dealt to many
tasks instead, and the lookup rows of those keys are copied to each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds a larger share of all rows, so there are at most 1,000.
HOT_SHARE = 0.001
SALTS = 64


def hot_keys(rows: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys that hold more than ``share`` of all rows; fewer than ``1 / share`` of them.

    They are counted at once, so that plans that use them repeatedly don't count again.
    The number of all rows is the sum of the sizes, so ``rows`` is read once.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    total = sizes.agg(F.sum("_rows")).scalar()
    return rows.sparkSession.createDataFrame(sizes.where(F.col("_rows") > total * share).select(key).toArrow())


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, hot: DataFrame, how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``key``, dealing the rows of ``hot`` keys to ``salts`` tasks.

    ``how`` is an inner or left join.  Null keys match nothing.
    """
    marked = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int")).otherwise(0)
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    many = rows.join(marked, key, "left").withColumn("_salt", salt).drop("_hot")
    few = lookup.join(marked, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return many.join(few, [key, "_salt"], how).drop("_salt")
