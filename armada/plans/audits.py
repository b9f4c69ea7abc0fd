"""Data-quality audits of the raw tables: contracts, repeats, conflicting
keys, orphans, lateness and spelling variants.  Each is one or two
aggregations; none collects rows to the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.contracts import RAW_CONTRACTS
from armada.functions import (
    is_null_token,
    month_of,
    normal_model,
    normal_vin,
    parse_date_multi,
    parse_datetime_text,
)
from armada.operators import audit_table
from armada.sources import Tables
from armada.sources.tables import DICTIONARY_TABLE, RAW_TABLES, STORED_MARTS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared rule of the four raw tables with its violations."""
    return _union([audit_table(tables[c.name], c) for c in RAW_CONTRACTS])


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (nulls equal), extra copies and repeated rows."""
    groups = df.groupBy(*df.columns).count()
    return groups.agg(
        F.sum("count").cast("bigint").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(F.col("count") > 1).alias("repeated_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
        "repeated_rows",
    )


def conflicting_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values carried by two or more distinct rows, with their versions."""
    return (
        df.distinct()
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(
            F.count("*").alias("versions"),
            F.min(parse_datetime_text(F.col("created_at"))).alias("first_created"),
            F.max(parse_datetime_text(F.col("created_at"))).alias("last_created"),
        )
        .where(F.col("versions") >= 2)
        .select(F.lit(table_name).alias("table_name"), "key_value", "versions", "first_created", "last_created")
    )


def unsold_serviced_vins(after_sales_raw: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """Serviced vehicles without a sale (exact vin text)."""
    return (
        after_sales_raw.join(sales_raw.select("vin"), "vin", "left_anti")
        .groupBy("vin")
        .agg(
            F.count("*").alias("tickets"),
            F.min("service_date").alias("first_service"),
            F.max("service_date").alias("last_service"),
        )
    )


def unknown_customer_services(after_sales_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Tickets of customers missing from the customer table.

    Tickets are counted per customer before the join, which then sees one row of each.
    """
    ids = customers_raw.select(F.col("id").alias("customer_id"))
    counted = after_sales_raw.groupBy("customer_id").agg(F.count("*").alias("tickets"), F.countDistinct("vin").alias("vins"))
    return counted.join(ids, "customer_id", "left_anti")


def late_rows(df: DataFrame, business_date: str, table_name: str, late_after_days: int = 7) -> DataFrame:
    """Rows, late rows and largest lag per business month."""
    lag = F.datediff(F.to_date(parse_datetime_text(F.col("created_at"))), F.col(business_date))
    return (
        df.select(month_of(F.col(business_date)).alias("periode"), lag.alias("lag"))
        .where(F.col("periode").isNotNull() & F.col("lag").isNotNull())
        .groupBy("periode")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("lag") > late_after_days).alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
        .select(F.lit(table_name).alias("table_name"), "periode", "rows", "late_rows", "max_lag_days")
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, repeats included."""
    return _union(
        [df.agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    )


def invalid_birth_dates(customers_raw: DataFrame) -> DataFrame:
    """dob texts that parse to null although they are no null marker."""
    dob = F.col("dob")
    return (
        customers_raw.where(dob.isNotNull() & parse_date_multi(dob).isNull() & ~is_null_token(dob))
        .groupBy(dob.alias("dob_text"))
        .agg(F.countDistinct("id").alias("customers"))
    )


def vin_spelling_variants(after_sales_raw: DataFrame) -> DataFrame:
    """Normal vin forms written in two or more ways."""
    return (
        after_sales_raw.groupBy(normal_vin(F.col("vin")).alias("vin_normal"))
        .agg(F.countDistinct("vin").alias("spellings"), F.count("*").alias("tickets"))
        .where(F.col("spellings") >= 2)
    )


def model_spelling_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and normal model form: spellings, rows and exact rows."""
    parts = []
    for name, df in tables.items():
        norm = normal_model(F.col("model"))
        parts.append(
            df.select("model", norm.alias("model_normal"))
            .groupBy("model_normal")
            .agg(
                F.countDistinct("model").alias("spellings"),
                F.count("*").alias("rows"),
                F.count_if(F.col("model") == F.col("model_normal")).alias("exact_rows"),
            )
            .select(F.lit(name).alias("table_name"), "model_normal", "spellings", "rows", "exact_rows")
        )
    return _union(parts)


# -- jobs over a folder of tables ----------------------------------------------
def check_constraints_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return check_constraints({n: getattr(t, n) for n in RAW_TABLES})


def duplicate_rows_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _union([duplicate_rows(getattr(t, n), n) for n in RAW_TABLES])


def conflicting_keys_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return conflicting_keys(t.customers_raw, "id", "customers_raw").unionByName(
        conflicting_keys(t.sales_raw, "vin", "sales_raw")
    )


def unsold_serviced_vins_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return unsold_serviced_vins(t.after_sales_raw, t.sales_raw)


def unknown_customer_services_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return unknown_customer_services(t.after_sales_raw, t.customers_raw)


def late_rows_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return late_rows(t.sales_raw, "invoice_date", "sales_raw").unionByName(
        late_rows(t.after_sales_raw, "service_date", "after_sales_raw")
    )


def row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return row_counts({n: getattr(t, n) for n in (*RAW_TABLES, DICTIONARY_TABLE, *STORED_MARTS)})


def invalid_birth_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_birth_dates(Tables(spark, folder).customers_raw)


def vin_spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    return vin_spelling_variants(Tables(spark, folder).after_sales_raw)


def model_spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return model_spelling_variants({"sales_raw": t.sales_raw, "after_sales_raw": t.after_sales_raw})


# -- reference SQL (DuckDB) for tests ------------------------------------------
UNSOLD_SERVICED_VINS_SQL = """
SELECT vin, CAST(count(*) AS BIGINT) AS tickets, min(service_date) AS first_service, max(service_date) AS last_service
FROM after_sales_raw WHERE vin NOT IN (SELECT vin FROM sales_raw WHERE vin IS NOT NULL)
GROUP BY vin
"""

UNKNOWN_CUSTOMER_SERVICES_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS tickets, CAST(count(DISTINCT vin) AS BIGINT) AS vins
FROM after_sales_raw WHERE customer_id NOT IN (SELECT id FROM customers_raw WHERE id IS NOT NULL)
GROUP BY customer_id
"""

DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
           CAST(sum(n) - count(*) AS BIGINT) AS extra_copies, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_rows
    FROM (SELECT count(*) AS n FROM {t} GROUP BY ALL)"""
    .replace("GROUP BY ALL", "GROUP BY " + cols)
    for t, cols in (
        ("customers_raw", "id, name, dob, created_at"),
        ("sales_raw", "vin, customer_id, model, invoice_date, price, created_at"),
        ("after_sales_raw", "service_ticket, vin, customer_id, model, service_date, service_type, created_at"),
        ("customer_address", "id, customer_id, address, city, province, created_at, file_name"),
    )
)

VIN_SPELLING_VARIANTS_SQL = """
SELECT upper(trim(vin)) AS vin_normal, CAST(count(DISTINCT vin) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS tickets
FROM after_sales_raw GROUP BY 1 HAVING count(DISTINCT vin) >= 2
"""

_CREATED_SQL = """CASE WHEN regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2} \\d{1,2}:\\d{2}:\\d{2}')
     THEN TRY_CAST(TRY_STRPTIME(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END"""

LATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, strftime({d}, '%Y-%m') AS periode, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(*) FILTER (WHERE lag > 7) AS BIGINT) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
    FROM (SELECT {d}, date_diff('day', {d}, CAST({_CREATED_SQL} AS DATE)) AS lag FROM {t})
    WHERE {d} IS NOT NULL AND lag IS NOT NULL GROUP BY 1, 2"""
    for t, d in (("sales_raw", "invoice_date"), ("after_sales_raw", "service_date"))
)

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t in (*RAW_TABLES, DICTIONARY_TABLE, *STORED_MARTS)
)
