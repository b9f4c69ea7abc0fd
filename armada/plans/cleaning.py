"""Repair jobs for the raw tables and the parsing reports behind them.

* prices: every dot removed, then read as a 64-bit whole number;
* birth dates: mixed ``yyyy-M-d`` / ``yyyy/M/d`` / ``d/M/yyyy`` text;
* created_at: ``yyyy-MM-dd H:mm:ss`` text with a one- or two-digit hour.

Rewrites are staged: the new table is written as a new version of the
store and published only when complete, so a failed run leaves the old
table readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.contracts import CUSTOMERS_RAW, SALES_RAW
from armada.functions import (
    contains_null_token,
    is_null_token,
    parse_date_multi,
    parse_date_seed,
    parse_datetime_text,
    parse_grouped_int,
)
from armada.operators import latest_per_key
from armada.session import workspace
from armada.sinks import TableStore
from armada.sources import Tables


class UnparseablePrices(ValueError):
    """Some non-null price text is not a whole number once dots are removed."""


# -- parsing reports ------------------------------------------------------------
def parse_prices(sales_raw: DataFrame) -> DataFrame:
    """Per distinct price text (null included): price and whether it reads."""
    text = F.col("price_text")
    price = parse_grouped_int(text)
    return (
        sales_raw.select(F.col("price").alias("price_text"))
        .distinct()
        .select("price_text", price.alias("price"), (text.isNull() | price.isNotNull()).alias("ok"))
    )


def parse_birth_dates(customers_raw: DataFrame) -> DataFrame:
    """Per distinct dob text (null included): the date the cleaning job reads."""
    return customers_raw.select(F.col("dob").alias("dob_text")).distinct().select(
        "dob_text", parse_date_multi(F.col("dob_text")).alias("dob")
    )


def parse_birth_dates_seed(customers_raw: DataFrame) -> DataFrame:
    """Per distinct dob text (null included): the date the seed load reads."""
    return customers_raw.select(F.col("dob").alias("dob_text")).distinct().select(
        "dob_text", parse_date_seed(F.col("dob_text")).alias("dob")
    )


def null_tokens(customers_raw: DataFrame) -> DataFrame:
    """Per distinct non-null dob text: exact-token and contains-token verdicts."""
    text = F.col("dob_text")
    return (
        customers_raw.where(F.col("dob").isNotNull())
        .select(F.col("dob").alias("dob_text"))
        .distinct()
        .select("dob_text", is_null_token(text).alias("exact_token"), contains_null_token(text).alias("contains_token"))
    )


def coerce_created_at(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and distinct created_at text: the timestamp and whether it reads."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.col("created_at").alias("created_at_text")).distinct()
        for name, df in tables.items()
    ]
    texts = reduce(lambda a, b: a.unionByName(b), parts)
    ts = parse_datetime_text(F.col("created_at_text"))
    return texts.select("table_name", "created_at_text", ts.alias("created_at"), ts.isNotNull().alias("ok"))


# -- rewrites ---------------------------------------------------------------------
def with_integer_prices(sales: DataFrame) -> DataFrame:
    return sales.withColumn("price", parse_grouped_int(F.col("price")))


def unreadable_prices(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("price").isNotNull() & parse_grouped_int(F.col("price")).isNull())


def _current_or(store: TableStore, name: str, given: DataFrame | None) -> DataFrame:
    return given if given is not None else store.read(name)


def clean_sales(store: TableStore, sales: DataFrame | None = None) -> DataFrame | None:
    """Rewrite ``sales_raw`` with integer prices.

    Fails with :class:`UnparseablePrices` (and changes nothing) if a non-null
    price does not parse.  An empty table is left alone (returns None).
    Running it on its own output changes nothing.
    """
    sales = _current_or(store, SALES_RAW.name, sales)
    if sales.isEmpty():
        return None
    bad = unreadable_prices(sales).limit(5).select("price").collect()
    if bad:
        raise UnparseablePrices(f"unreadable prices, e.g. {[r.price for r in bad]}")
    store.replace(SALES_RAW.name, with_integer_prices(sales))
    return store.read(SALES_RAW.name)


def clean_sales_quarantine(store: TableStore, sales: DataFrame | None = None) -> DataFrame | None:
    """Rewrite ``sales_raw`` with integer prices; rows whose price text does
    not parse go to ``sales_raw_quarantine`` with their original text."""
    sales = _current_or(store, SALES_RAW.name, sales)
    if sales.isEmpty():
        return None
    ok = F.col("price").isNull() | parse_grouped_int(F.col("price")).isNotNull()
    store.replace_many(
        {
            SALES_RAW.name: with_integer_prices(sales.where(ok)),
            f"{SALES_RAW.name}_quarantine": sales.where(~ok).withColumn("rule", F.lit("bad_value")),
        }
    )
    return store.read(SALES_RAW.name)


def _added(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Distinct ``rows`` and those that table ``name`` holds already."""
    return (rows.unionByName(store.read(name)) if store.exists(name) else rows).distinct()


#: The current row of a vehicle is the greatest by these columns.
SALES_ORDER = ("created_at", "price", "invoice_date", "customer_id", "model")


def split_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid sales with integer price and typed created_at, and the other rows as text.

    A valid row lacks no value, can be read and keeps to the length limits.
    """
    sales = sales.select(*SALES_RAW.schema.fieldNames()).withColumns({c: F.col(c).cast("string") for c in ("price", "created_at")})
    read = {"price": parse_grouped_int(F.col("price")), "created_at": parse_datetime_text(F.col("created_at"))}
    valid = F.lit(True)
    for c in SALES_RAW.required:
        valid = valid & read.get(c, F.col(c)).isNotNull()
    for c, most in SALES_RAW.max_length.items():
        valid = valid & F.coalesce(F.length(c) <= most, F.lit(False))
    return sales.where(valid).withColumns(read), sales.where(~valid)


def current_sales(store: TableStore, sales: DataFrame | None = None) -> DataFrame:
    """Rewrite ``sales_raw`` with one typed row per vehicle, its latest correction.

    Ties on created_at go to the highest price, invoice date, customer id and
    model.  Replaced versions are kept in ``sales_raw_history``; rows that lack a
    value, can't be read or are too long go to ``sales_raw_quarantine`` as
    delivered.  Running it on its own output changes nothing.
    """
    typed, invalid = split_sales(_current_or(store, SALES_RAW.name, sales))
    current = store.stage(latest_per_key(typed, ["vin"], [F.col(c).desc() for c in SALES_ORDER]), "current-sales")
    history, quarantine = f"{SALES_RAW.name}_history", f"{SALES_RAW.name}_quarantine"
    store.replace_many(
        {
            SALES_RAW.name: current,
            history: _added(store, history, typed.subtract(current)),
            quarantine: _added(store, quarantine, invalid.withColumn("rule", F.lit("invalid_row"))),
        }
    )
    return store.read(SALES_RAW.name)


def clean_customers(store: TableStore, customers: DataFrame | None = None) -> DataFrame | None:
    """Rewrite ``customers_raw`` with parsed birth dates (unreadable -> null)."""
    customers = _current_or(store, CUSTOMERS_RAW.name, customers)
    if customers.isEmpty():
        return None
    store.replace(CUSTOMERS_RAW.name, customers.withColumn("dob", parse_date_multi(F.col("dob").cast("string"))))
    return store.read(CUSTOMERS_RAW.name)


# -- jobs over a folder of tables ----------------------------------------------
SALES_COLUMNS = ["vin", "customer_id", "model", "invoice_date", "price", "created_at"]


def parse_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_prices(Tables(spark, folder).sales_raw)


def parse_birth_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_birth_dates(Tables(spark, folder).customers_raw)


def parse_birth_dates_seed_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_birth_dates_seed(Tables(spark, folder).customers_raw)


def null_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_tokens(Tables(spark, folder).customers_raw)


def coerce_created_at_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return coerce_created_at(
        {"customers_raw": t.customers_raw, "sales_raw": t.sales_raw, "after_sales_raw": t.after_sales_raw}
    )


def clean_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean a copy of the sales table in a fresh store.

    When a price does not parse the job fails without writing, and this
    report returns no rows.
    """
    sales = Tables(spark, folder).sales_raw.select(*SALES_COLUMNS)
    store = TableStore(spark, workspace(spark, "clean-sales"))
    try:
        out = clean_sales(store, sales)
    except UnparseablePrices:
        return with_integer_prices(sales).limit(0)
    return out if out is not None else with_integer_prices(sales)


def clean_sales_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    sales = Tables(spark, folder).sales_raw.select(*SALES_COLUMNS)
    store = TableStore(spark, workspace(spark, "clean-sales"))
    out = clean_sales_quarantine(store, sales)
    return out if out is not None else with_integer_prices(sales)


def current_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return current_sales(TableStore(spark, workspace(spark, "current-sales")), Tables(spark, folder).sales_raw)


def clean_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    customers = Tables(spark, folder).customers_raw.select("id", "name", "dob", "created_at")
    store = TableStore(spark, workspace(spark, "clean-customers"))
    out = clean_customers(store, customers)
    return out if out is not None else customers.withColumn("dob", parse_date_multi(F.col("dob")))


# -- reference SQL (DuckDB) for tests ------------------------------------------
PARSE_PRICES_SQL = """
SELECT price AS price_text, TRY_CAST(trim(replace(price, '.', '')) AS BIGINT) AS price,
       price IS NULL OR TRY_CAST(trim(replace(price, '.', '')) AS BIGINT) IS NOT NULL AS ok
FROM (SELECT DISTINCT price FROM sales_raw)
"""
