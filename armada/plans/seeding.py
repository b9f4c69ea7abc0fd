"""Seed load of the three raw tables from delivered files.

Headers are matched case-insensitively and columns bound by name.  Per-table
fixes: birth dates read by the seed rules, prices with dots removed, and
every created_at read as a timestamp.  The tables are then audited against
their contracts; :func:`seed_tables` publishes all three or none, while
:func:`seed_tables_quarantine` publishes the rows that pass and quarantines
the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armada.contracts import AFTER_SALES, CUSTOMERS, SALES, TableContract
from armada.functions import parse_date_seed, parse_datetime_text, parse_grouped_int
from armada.session import workspace
from armada.sinks import TableStore
from armada.sources import Tables

SEED_CONTRACTS = (CUSTOMERS, SALES, AFTER_SALES)
BY_NAME = {c.name: c for c in SEED_CONTRACTS}


class SeedRejected(ValueError):
    def __init__(self, violations: DataFrame):
        super().__init__("seed tables break their contracts; nothing was published")
        self.violations = violations


def bind_by_name(df: DataFrame, contract: TableContract) -> DataFrame:
    """Select the contract's columns by case-insensitive header name."""
    lowered = {c.strip().lower(): c for c in df.columns}
    missing = [f for f in contract.schema.fieldNames() if f not in lowered]
    if missing:
        raise ValueError(f"{contract.name}: missing columns {missing}")
    return df.select(*[F.col(f"`{lowered[f]}`").alias(f) for f in contract.schema.fieldNames()])


def _fixes(contract: TableContract) -> dict[str, Column]:
    fixes = {"created_at": parse_datetime_text(F.col("created_at").cast("string"))}
    if contract.name == CUSTOMERS.name:
        fixes["dob"] = parse_date_seed(F.col("dob").cast("string"))
    if contract.name == SALES.name:
        fixes["price"] = parse_grouped_int(F.col("price"))
    return fixes


def _bad_values(contract: TableContract) -> dict[str, Column]:
    """Per fixed column: raw text present but unreadable."""
    bad = {"created_at": F.col("created_at").isNotNull() & parse_datetime_text(F.col("created_at").cast("string")).isNull()}
    if contract.name == SALES.name:
        bad["price"] = F.col("price").isNotNull() & parse_grouped_int(F.col("price")).isNull()
    return bad


def _required(contract: TableContract) -> list[str]:
    return [c for c in contract.schema.fieldNames() if c != "dob"]


def seed_violations(raw: DataFrame, contract: TableContract) -> DataFrame:
    """(table_name, rule, column_name, violations) with violations > 0."""
    fixed = raw.withColumns({f"_fixed_{k}": v for k, v in _fixes(contract).items()})
    after = {c: (F.col(f"_fixed_{c}") if f"_fixed_{c}" in fixed.columns else F.col(c)) for c in contract.schema.fieldNames()}
    checks = []
    for c in _required(contract):
        checks.append(("not_null", c, F.count_if(after[c].isNull())))
    for c, limit in contract.max_length.items():
        checks.append(("too_long", c, F.count_if(F.length(F.col(c).cast("string")) > limit)))
    for c, cond in _bad_values(contract).items():
        checks.append(("bad_value", c, F.count_if(cond)))
    counts = fixed.agg(*[e.alias(f"_{i}") for i, (_, _, e) in enumerate(checks)])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("violations"))
                      for i, (r, c, _) in enumerate(checks)])
        ).alias("r")
    ).select("r.*")
    key = list(contract.key)
    dup = (
        raw.groupBy(*key).count().where(F.col("count") > 1)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("duplicate_key").alias("rule"), F.lit(",".join(key)).alias("column_name"), "violations")
    )
    return (
        dup.unionByName(stacked)
        .where(F.col("violations") > 0)
        .select(F.lit(contract.name).alias("table_name"), "rule", "column_name", "violations")
    )


def typed(raw: DataFrame, contract: TableContract) -> DataFrame:
    fixed = raw.withColumns(_fixes(contract))
    return fixed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.schema.fields])


def seed_tables(store: TableStore, delivered: dict[str, DataFrame], raise_on_violation: bool = True) -> DataFrame:
    """Audit all three tables first; publish all of them only if none breaks
    its contract.  Returns the violations (checkpointed)."""
    bound = {name: bind_by_name(delivered[name], BY_NAME[name]) for name in BY_NAME}
    violations = reduce(
        lambda a, b: a.unionByName(b), [seed_violations(df, BY_NAME[n]) for n, df in bound.items()]
    ).checkpoint()
    if not violations.isEmpty():
        if raise_on_violation:
            raise SeedRejected(violations)
        return violations
    store.replace_many({n: typed(df, BY_NAME[n]) for n, df in bound.items()})
    return violations


def row_failures(contract: TableContract, key_rows: Column | None = None) -> Column:
    """First rule that a row breaks (null when it passes).

    Repeated keys count as a fault only if ``key_rows``, the number of distinct
    rows with the row's key, is given."""
    after = _fixes(contract)
    rules = [] if key_rows is None else [(key_rows > 1, "duplicate_key")]
    for c in _required(contract):
        rules.append(((after[c] if c in after else F.col(c)).isNull(), "not_null"))
    for c, limit in contract.max_length.items():
        rules.append((F.length(F.col(c).cast("string")) > limit, "too_long"))
    for c, cond in _bad_values(contract).items():
        if c not in _required(contract):  # else it is null after the fixes, which was found above
            rules.append((cond, "bad_value"))
    expr = None
    for cond, name in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def judged_rows(raw: DataFrame, contract: TableContract) -> DataFrame:
    """Distinct rows with their number of ``_copies`` and the first ``rule`` they break.

    ``_key_rows`` counts the distinct rows with the row's key.  Equal rows have equal keys,
    so rows dealt by key and sorted once, key first, serve both counts.
    """
    key, rest = list(contract.key), [c for c in raw.columns if c not in contract.key]
    copies = Window.partitionBy(*key, *rest).orderBy(*key)
    distinct = raw.repartition(*key).select(
        "*",
        F.count("*").over(copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_copies"),
        F.row_number().over(copies).alias("_copy"),
    ).where("_copy = 1").drop("_copy")
    with_keys = distinct.withColumn("_key_rows", F.count("*").over(Window.partitionBy(*key)))
    return with_keys.withColumn("rule", row_failures(contract, F.col("_key_rows")))


def seed_tables_quarantine(store: TableStore, delivered: dict[str, DataFrame]) -> DataFrame:
    """Publish rows that meet the contracts, quarantine the rest.

    Exact repeats collapse first; a key held by two distinct rows sends
    both to quarantine.  Returns counts per table.
    """
    writes, counts = {}, []
    for name, contract in BY_NAME.items():
        raw = bind_by_name(delivered[name], contract)
        judged = judged_rows(raw, contract).checkpoint()
        writes[name] = typed(judged.where(F.col("rule").isNull()), contract)
        writes[f"{name}_quarantine"] = judged.where(F.col("rule").isNotNull()).drop("_key_rows", "_copies")
        counts.append(
            judged.agg(
                F.sum("_copies").cast("bigint").alias("rows_in"),
                F.count_if(F.col("rule").isNotNull()).alias("rows_quarantined"),
                F.count_if(F.col("rule").isNull()).alias("rows_published"),
                F.count("*").alias("_distinct"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
                (F.coalesce("rows_in", F.lit(0)) - F.col("_distinct")).cast("bigint").alias("rows_repeated"),
                "rows_quarantined",
                "rows_published",
            )
        )
    store.replace_many(writes)
    return reduce(lambda a, b: a.unionByName(b), counts)


def seed_from_folder(spark: SparkSession, csv_folder: str, store: TableStore) -> DataFrame:
    """Seed from a folder of ``<table>.csv`` files (all columns read as text)."""
    from armada.sources import read_csv_folder

    return seed_tables(store, read_csv_folder(spark, csv_folder))


# -- jobs over a folder of tables ----------------------------------------------
def _delivered(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {"customers_raw": t.customers_raw, "sales_raw": t.sales_raw, "after_sales_raw": t.after_sales_raw}


def seed_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, workspace(spark, "seed"))
    return seed_tables(store, _delivered(spark, folder), raise_on_violation=False)


def seed_tables_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, workspace(spark, "seed"))
    return seed_tables_quarantine(store, _delivered(spark, folder))
