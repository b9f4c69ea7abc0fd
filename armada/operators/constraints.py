"""Audit of table contracts: repeated keys, missing required values and
over-long text, as one row per (table, rule, column)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armada.contracts import TableContract

AUDIT_COLUMNS = ("table_name", "rule", "column_name", "violations")


def duplicate_key_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """One-row frame: how many rows carry a key value that occurs more than once."""
    return (
        df.groupBy(*key)
        .count()
        .where(F.col("count") > 1)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations"))
    )


def audit_table(df: DataFrame, contract: TableContract, table_name: str | None = None) -> DataFrame:
    """Every declared rule of the contract with its violation count, zeros included.

    Nulls and lengths are counted in one pass; repeated keys need one
    aggregation on the key.  Lengths are Unicode characters.
    """
    name = table_name or contract.name
    checks = []
    for c in contract.required:
        checks.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, limit in contract.max_length.items():
        checks.append(("too_long", c, F.count_if(F.length(F.col(c)) > limit)))
    counts = df.agg(*[expr.alias(f"_{i}") for i, (_, _, expr) in enumerate(checks)])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                             F.col(f"_{i}").cast("bigint").alias("violations"))
                    for i, (rule, col, _) in enumerate(checks)
                ]
            )
        ).alias("r")
    ).select("r.*")
    dup = duplicate_key_rows(df, list(contract.key)).select(
        F.lit("duplicate_key").alias("rule"),
        F.lit(",".join(contract.key)).alias("column_name"),
        "violations",
    )
    return dup.unionByName(stacked).select(F.lit(name).alias("table_name"), "rule", "column_name", "violations")
