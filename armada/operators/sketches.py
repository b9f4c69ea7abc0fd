"""Mergeable sketches for one-pass approximate aggregates.

* distinct counts: theta sketches (exact while a group holds fewer than
  2^lg_nom_entries distinct values, ~1/sqrt(k) relative error above);
* quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna), whose result
  is always one of the group's values;
* heavy hitters: Misra-Gries summaries built per partition with pandas and
  merged in Spark, so the shuffle carries at most ``k`` counters per
  partition whatever the number of distinct keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armada.staging import staged

DEFAULT_LG_NOM_ENTRIES = 14  # k = 16384: exact below 16,384 values, ~0.8% error above


def approx_distinct(c: Column | str, lg_nom_entries: int = DEFAULT_LG_NOM_ENTRIES) -> Column:
    """Estimated distinct count of ``c`` per group (partial aggregation)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_nom_entries))


def approx_quantiles(c: Column | str, probabilities: Sequence[float], accuracy: int = 10_000) -> Column:
    """Array of approximate quantiles; rank error at most n / accuracy."""
    return F.percentile_approx(c, list(probabilities), accuracy)


def _misra_gries_partition(key: str, k: int):
    def summarise(batches):
        counts = None
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            vc = pdf[key].value_counts(dropna=False)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > k:
                top = counts.nlargest(k + 1)
                counts = top.iloc[:k] - top.iloc[k]
                counts = counts[counts > 0]
        if counts is None:
            return
        yield pd.DataFrame(
            {
                key: pd.array(list(counts.index) + [None], dtype="Int64"),
                "counter": pd.array(list(counts.astype("int64").values) + [0], dtype="Int64"),
                "partition_rows": pd.array([0] * len(counts) + [rows], dtype="Int64"),
            }
        )

    return summarise


def heavy_hitters(df: DataFrame, key: str, min_share: float, max_error: float = 0.001) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with estimated counts.

    One pass over ``df``.  Each partition keeps at most ``k`` Misra-Gries
    counters and one batch, ``k + 1 >= 1 / max_error``; the counters are summed
    per key and reduced once more to ``k``.  Every estimate undercounts by
    at most N/(k+1) <= ``max_error`` * N, so every key with a true share of
    ``min_share`` or more is reported, and every reported key holds at least
    ``min_share - max_error`` of the rows.  ``key`` must be a bigint column.
    """
    k = max(1, math.ceil(1.0 / max_error) - 1)
    schema = T.StructType(
        [
            T.StructField(key, T.LongType()),
            T.StructField("counter", T.LongType()),
            T.StructField("partition_rows", T.LongType()),
        ]
    )
    summaries = staged(df.select(key).mapInPandas(_misra_gries_partition(key, k), schema), "heavy-hitters")
    total = summaries.agg(F.sum("partition_rows").alias("n"))
    merged = summaries.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("counter").alias("counter"))
    # The (k+1)-th largest merged counter is subtracted from all (global merge step).
    cut = merged.orderBy(F.col("counter").desc()).limit(k + 1).agg(
        F.when(F.count("*") > k, F.min("counter")).otherwise(F.lit(0)).alias("cut")
    )
    n = total.scalar()
    estimated = merged.select(key, (F.col("counter") - cut.scalar()).alias("estimated"))
    threshold = n * F.lit(min_share - max_error)
    return estimated.where((F.col("estimated") > 0) & (F.col("estimated") >= threshold))
