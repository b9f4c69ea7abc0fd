"""Keyed upsert of a mart: new keys inserted, existing keys replaced, keys
that vanish from the source kept as stored.  Values are replaced, never
added."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RepeatedKeys(ValueError):
    """The rows to merge hold a key more than once."""


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`RepeatedKeys` if a key occurs twice (one aggregate)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise RepeatedKeys(f"key {dict(zip(keys, dup[0][:len(keys)]))} occurs {dup[0]['count']} times")


def upsert(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` plus the stored rows whose key ``new`` does not hold.

    One anti join (both sides shuffled on the key) and a union; no row of
    ``stored`` is dropped unless ``new`` replaces it.
    """
    columns = new.columns
    kept = stored.join(new.select(*keys), on=list(keys), how="left_anti")
    return kept.select(*columns).unionByName(new.select(*columns))
