"""The two report marts and their refresh.

* ``sales_monthly``: revenue per month, price class and model.  The class is
  set per sale before summing, so two 390,000,000 sales stay MEDIUM.
* ``customer_service_yearly``: tickets per year and vehicle with the
  customer's name, latest address and a priority band.

Refreshes are keyed upserts: new keys inserted, existing keys overwritten,
keys that vanish from the source kept with their old stamp.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.contracts import CUSTOMER_SERVICE_YEARLY, SALES_MONTHLY
from armada.functions import (
    clean_text,
    month_of,
    parse_datetime_text,
    parse_grouped_int,
    price_class,
    service_priority,
    year_of,
)
from armada.operators import assert_unique_keys, hot_keys, latest_per_key, spread_join, upsert
from armada.session import run_timestamp, timestamp_literal, workspace
from armada.sinks import TableStore
from armada.sources import Tables

SALES_KEY = list(SALES_MONTHLY.key)
SERVICE_KEY = list(CUSTOMER_SERVICE_YEARLY.key)


# -- monthly sales -----------------------------------------------------------
def priced_sales(sales_raw: DataFrame) -> DataFrame:
    """Sales with integer price, month and class; every row and column kept."""
    price = parse_grouped_int(F.col("price"))
    return sales_raw.withColumns(
        {
            "periode": month_of(F.col("invoice_date")),
            "class": price_class(price),
            "price": price,
        }
    )


def price_class_per_sale(sales_raw: DataFrame) -> DataFrame:
    """Every sale with its parsed price and class."""
    price = parse_grouped_int(F.col("price"))
    return sales_raw.select("vin", price.alias("price"), price_class(price).alias("class"))


def sales_monthly(sales_raw: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Revenue per (periode, class, model); rows without a month or class are
    left out.  One partial + final hash aggregation."""
    return (
        priced_sales(sales_raw)
        .where(F.col("periode").isNotNull() & F.col("class").isNotNull())
        .groupBy("periode", "class", "model")
        .agg(F.sum("price").cast("bigint").alias("total_sales"))
        .withColumn("last_updated", timestamp_literal(run_timestamp(run_ts)))
    )


def sales_monthly_collated(sales_raw: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """As :func:`sales_monthly`, with model texts grouped ignoring case and
    accents (spaces still count); the label is the smallest member text."""
    return (
        priced_sales(sales_raw)
        .where(F.col("periode").isNotNull() & F.col("class").isNotNull())
        .groupBy("periode", "class", F.collate(F.col("model"), "UNICODE_CI_AI").alias("_model_group"))
        .agg(
            F.min(F.col("model").cast("string")).alias("model"),
            F.sum("price").cast("bigint").alias("total_sales"),
        )
        .select("periode", "class", "model", "total_sales")
        .withColumn("last_updated", timestamp_literal(run_timestamp(run_ts)))
    )


def touched_periods(sales_raw: DataFrame, since: _dt.datetime) -> DataFrame:
    """Months holding a sale entered at or after ``since``."""
    return (
        sales_raw.where(parse_datetime_text(F.col("created_at")) >= timestamp_literal(since))
        .select(month_of(F.col("invoice_date")).alias("periode"))
        .where(F.col("periode").isNotNull())
        .distinct()
    )


def mart_reconciliation(sales_raw: DataFrame) -> DataFrame:
    """Per month: source total, mart total, rows the mart cannot hold."""
    priced = priced_sales(sales_raw).where(F.col("periode").isNotNull())
    source = priced.groupBy("periode").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("source_total"),
        F.count_if(F.col("price").isNull()).cast("bigint").alias("dropped_rows"),
    )
    mart = sales_monthly(sales_raw).groupBy("periode").agg(F.sum("total_sales").cast("bigint").alias("mart_total"))
    return (
        source.join(mart, "periode", "left")
        .select(
            "periode",
            "source_total",
            F.coalesce(F.col("mart_total"), F.lit(0)).cast("bigint").alias("mart_total"),
            "dropped_rows",
        )
        .withColumn("balanced", F.col("source_total") == F.col("mart_total"))
    )


# -- yearly service ----------------------------------------------------------
def service_counts(after_sales_raw: DataFrame) -> DataFrame:
    """Tickets per (periode, vin, customer_id), repeats included; null
    service dates left out.  vin is exact text."""
    return (
        after_sales_raw.where(F.col("service_date").isNotNull())
        .groupBy(year_of(F.col("service_date")).alias("periode"), "vin", "customer_id")
        .agg(F.count("service_ticket").alias("count_service"))
        .withColumn("priority", service_priority(F.col("count_service")))
    )


def customer_names(customers_raw: DataFrame) -> DataFrame:
    """(id, name) from each id's row with the latest created_at, ties to the
    greatest name."""
    return latest_per_key(
        customers_raw.select("id", "name", parse_datetime_text(F.col("created_at")).alias("_ts")),
        ["id"],
        [F.col("_ts").desc_nulls_last(), F.col("name").desc_nulls_last()],
    ).select("id", "name")


def latest_addresses(customer_address: DataFrame) -> DataFrame:
    """(customer_id, address): cleaned address of each customer's highest id.

    A null address on that row stays null; dates do not matter.
    """
    cols = ["customer_id", "id", "address"]
    order = [F.col("id").desc()]
    if "file_name" in customer_address.columns:
        cols.append("file_name")
        order.append(F.col("file_name").asc())
    return latest_per_key(customer_address.select(*cols), ["customer_id"], order).select(
        "customer_id", clean_text(F.col("address")).alias("address")
    )


def known_service_counts(after_sales_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Service counts of customers present in the customer table."""
    ids = customers_raw.select(F.col("id").alias("customer_id")).distinct()
    return service_counts(after_sales_raw).join(ids, "customer_id", "left_semi")


def service_winners(after_sales_raw: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per (periode, vin): its tickets and the customer it goes to.

    ``customers`` has one row per ``customer_id``, whose columns are added.  When several
    of them serviced one vehicle in a year, the highest count wins, then the highest
    customer_id.  Fleet operators hold many tickets, so their counts are spread over tasks.
    """
    known = spread_join(service_counts(after_sales_raw), customers, "customer_id", hot_keys(after_sales_raw, "customer_id"))
    return latest_per_key(known, ["periode", "vin"], [F.col("count_service").desc(), F.col("customer_id").desc()])


def customer_service_yearly(
    after_sales_raw: DataFrame,
    customers_raw: DataFrame,
    addresses: DataFrame,
    run_ts: _dt.datetime | None = None,
    addresses_are_latest: bool = False,
) -> DataFrame:
    """Yearly mart, one row per (periode, vin).

    Names and addresses meet first, with one row per customer, so that the
    tickets are joined by customer only once.
    """
    latest = addresses if addresses_are_latest else latest_addresses(addresses)
    customers = customer_names(customers_raw).withColumnsRenamed({"id": "customer_id", "name": "customer_name"})
    return yearly_mart_rows(service_winners(after_sales_raw, customers.join(latest, "customer_id", "left")), run_ts)


def yearly_mart_rows(winners: DataFrame, run_ts: _dt.datetime | None = None, *extra: str | Column) -> DataFrame:
    """The mart's columns, and ``extra`` ones, stamped with one run time."""
    return winners.select(
        "periode",
        "vin",
        "customer_name",
        "address",
        F.col("count_service").cast("int").alias("count_service"),
        "priority",
        timestamp_literal(run_timestamp(run_ts)).alias("last_updated"),
        *extra,
    )


def service_year_collisions(after_sales_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Vehicle-years serviced under two or more known customers, with the
    customer the yearly mart keeps."""
    counts = known_service_counts(after_sales_raw, customers_raw)
    return (
        counts.groupBy("periode", "vin")
        .agg(
            F.count("*").alias("customers"),
            F.sum("count_service").cast("bigint").alias("total_count"),
            F.max(F.struct("count_service", "customer_id")).alias("_w"),
        )
        .where(F.col("customers") >= 2)
        .select(
            "periode",
            "vin",
            "customers",
            "total_count",
            F.col("_w.customer_id").alias("winner_customer_id"),
            F.col("_w.count_service").cast("bigint").alias("winner_count"),
        )
    )


def priority_distribution(mart: DataFrame) -> DataFrame:
    """Vehicles and tickets per (periode, priority) of the yearly mart."""
    return mart.groupBy("periode", "priority").agg(
        F.count("*").alias("vehicles"), F.sum("count_service").cast("bigint").alias("tickets")
    )


# -- refresh by upsert --------------------------------------------------------
def refresh_mart(
    store: TableStore, name: str, new_rows: DataFrame, keys: list[str], stored: DataFrame | None = None
) -> DataFrame:
    """Upsert ``new_rows`` into mart ``name`` of ``store`` and return it.

    ``stored`` is the mart before the refresh (default: the store's current
    version).  The merge is written as a new version and published only
    when complete, so a failed merge keeps the old mart.  Repeated new keys
    reject the merge.
    """
    new_rows = store.stage(new_rows, f"{name}-new")
    assert_unique_keys(new_rows, keys)
    if stored is None:
        stored = store.read(name) if store.exists(name) else new_rows.limit(0)
    merged = upsert(stored.select(*new_rows.columns), new_rows, keys)
    store.replace(name, merged)
    return store.read(name)


def refresh_partitions(
    store: TableStore, name: str, new_rows: DataFrame, keys: list[str], partition_col: str = "periode"
) -> None:
    """Upsert ``new_rows`` into a mart partitioned by ``partition_col``,
    rewriting only the partitions the new rows touch.  The first call
    creates the mart."""
    assert_unique_keys(new_rows, keys)
    if not store.exists(name):
        store.replace(name, new_rows, partition_col)
        return
    periods = new_rows.select(partition_col).distinct()
    current = store.read(name).select(*new_rows.columns).join(periods, partition_col, "left_semi")
    with store.release() as release:
        release.replace_partitions(name, upsert(current, new_rows, keys), partition_col)


def refresh_months(
    store: TableStore, name: str, new_rows: DataFrame, periods: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Upsert the rows of the given months only; other months are not rewritten.

    ``stored`` is the mart before the refresh if the store does not hold it yet.
    """
    new_rows = store.stage(new_rows.join(periods, "periode", "left_semi"), f"{name}-new")
    assert_unique_keys(new_rows, SALES_KEY)
    with store.release() as release:
        if store.exists(name):
            current = store.read(name).select(*new_rows.columns)
        else:
            current = release.replace(name, stored.select(*new_rows.columns), "periode")
        merged = upsert(current.join(periods, "periode", "left_semi"), new_rows, SALES_KEY)
        release.replace_partitions(name, merged.select(*new_rows.columns), "periode")
    return store.read(name).select(*new_rows.columns)


def refresh_entered_sales(store: TableStore, name: str, sales_raw: DataFrame, run_ts: _dt.datetime | None = None) -> None:
    """Refresh the months of sales entered since the mart was last refreshed."""
    since = store.read(name).agg(F.max("last_updated")).first()[0]
    periods = store.stage(touched_periods(sales_raw, since), "touched-months")
    if not periods.isEmpty():
        refresh_months(store, name, sales_monthly(sales_raw, run_ts), periods)


def partition_sizes(store: TableStore, marts: dict[str, DataFrame]) -> DataFrame:
    """Store each mart with one partition per periode; rows and bytes of each.

    Null and empty periods get partitions of their own: ``part`` spells them
    apart, and ``periode`` itself stays in the files.
    """
    sizes = None
    for name, mart in marts.items():
        part = F.coalesce(F.concat(F.lit("p"), F.col("periode")), F.lit("none"))
        store.replace(name, mart.withColumn("part", part), partition_by="part")
        files = store.read(name).groupBy("periode", "_metadata.file_path").agg(F.count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes"))
        found = files.groupBy(F.lit(name).alias("table_name"), "periode").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
        sizes = found if sizes is None else sizes.unionByName(found)
    return sizes


def refresh_changes(new_rows: DataFrame, stored: DataFrame, keys: list[str], name: str) -> DataFrame:
    """What an upsert of ``new_rows`` would do to ``stored``, counted by periode.

    Keys are inserted, changed, unchanged or stale (stored only, which an upsert
    keeps).  ``last_updated`` is not compared.  Both sides meet in one grouping.
    """
    values = [c for c in new_rows.columns if c not in (*keys, "last_updated")]
    row = F.struct(*values)
    both = new_rows.select(*keys, row.alias("new"), F.lit(None).alias("old")).unionByName(
        stored.select(*keys, F.lit(None).alias("new"), row.alias("old"))
    )
    met = both.groupBy(*keys).agg(F.max("new").alias("new"), F.max("old").alias("old"))
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    kept = F.col("new").isNotNull() & F.col("old").isNotNull()
    return met.groupBy(F.lit(name).alias("table_name"), "periode").agg(
        F.count_if(F.col("old").isNull()).alias("inserted"),
        F.count_if(kept & ~same).alias("changed"),
        F.count_if(kept & same).alias("unchanged"),
        F.count_if(F.col("new").isNull()).alias("stale"),
    )


# -- jobs over a folder of tables ----------------------------------------------
def sales_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_monthly(Tables(spark, folder).sales_raw)


def sales_monthly_collated_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_monthly_collated(Tables(spark, folder).sales_raw)


def price_class_per_sale_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_class_per_sale(Tables(spark, folder).sales_raw)


def mart_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return mart_reconciliation(Tables(spark, folder).sales_raw)


def service_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return service_counts(Tables(spark, folder).after_sales_raw).withColumn(
        "count_service", F.col("count_service").cast("bigint")
    )


def customer_service_yearly_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_service_yearly(t.after_sales_raw, t.customers_raw, t.customer_address)


def service_year_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return service_year_collisions(t.after_sales_raw, t.customers_raw)


def priority_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return priority_distribution(customer_service_yearly(t.after_sales_raw, t.customers_raw, t.customer_address))


def sales_monthly_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    store = TableStore(spark, workspace(spark, "marts"))
    return refresh_mart(store, "sales_monthly", sales_monthly(t.sales_raw), SALES_KEY, stored=t.sales_monthly_stored)


def customer_service_yearly_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    store = TableStore(spark, workspace(spark, "marts"))
    new = customer_service_yearly(t.after_sales_raw, t.customers_raw, t.customer_address)
    return refresh_mart(store, "customer_service_yearly", new, SERVICE_KEY, stored=t.service_yearly_stored)


INCREMENTAL_SINCE = _dt.datetime(2026, 7, 1)


def sales_monthly_incremental_job(spark: SparkSession, folder: str, since: _dt.datetime = INCREMENTAL_SINCE) -> DataFrame:
    t = Tables(spark, folder)
    store = TableStore(spark, workspace(spark, "marts"))
    periods = touched_periods(t.sales_raw, since)
    return refresh_months(store, "sales_monthly", sales_monthly(t.sales_raw), periods, stored=t.sales_monthly_stored)


# -- reference SQL (DuckDB) for tests ------------------------------------------
PRICE_SQL = "TRY_CAST(trim(replace(price, '.', '')) AS BIGINT)"
PRICE_CLASS_SQL = """CASE WHEN price <= 250000000 THEN 'LOW'
     WHEN price BETWEEN 250000001 AND 400000000 THEN 'MEDIUM'
     WHEN price >= 400000001 THEN 'HIGH' END"""

SALES_MONTHLY_SQL = f"""
WITH s AS (SELECT strftime(invoice_date, '%Y-%m') AS periode, model, {PRICE_SQL} AS price FROM sales_raw)
SELECT periode, {PRICE_CLASS_SQL} AS class, model, CAST(sum(price) AS BIGINT) AS total_sales
FROM s WHERE periode IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2, 3
"""

PRICE_CLASS_PER_SALE_SQL = f"""
WITH s AS (SELECT vin, {PRICE_SQL} AS price FROM sales_raw)
SELECT vin, price, {PRICE_CLASS_SQL} AS class FROM s
"""

MART_RECONCILIATION_SQL = f"""
WITH s AS (SELECT strftime(invoice_date, '%Y-%m') AS periode, {PRICE_SQL} AS price FROM sales_raw
           WHERE invoice_date IS NOT NULL)
SELECT periode, CAST(coalesce(sum(price), 0) AS BIGINT) AS source_total,
       CAST(coalesce(sum(price), 0) AS BIGINT) AS mart_total,
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS dropped_rows,
       true AS balanced
FROM s GROUP BY periode
"""

SERVICE_COUNTS_SQL = """
SELECT strftime(service_date, '%Y') AS periode, vin, customer_id,
       CAST(count(service_ticket) AS BIGINT) AS count_service,
       CASE WHEN count(service_ticket) < 5 THEN 'LOW'
            WHEN count(service_ticket) BETWEEN 5 AND 10 THEN 'MED'
            WHEN count(service_ticket) > 10 THEN 'HIGH' END AS priority
FROM after_sales_raw WHERE service_date IS NOT NULL
GROUP BY 1, 2, 3
"""

_KNOWN_COUNTS_SQL = """
counts AS (
  SELECT strftime(service_date, '%Y') AS periode, vin, customer_id, count(*) AS n
  FROM after_sales_raw WHERE service_date IS NOT NULL
    AND customer_id IN (SELECT id FROM customers_raw)
  GROUP BY 1, 2, 3)
"""

SERVICE_YEAR_COLLISIONS_SQL = f"""
WITH {_KNOWN_COUNTS_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY periode, vin ORDER BY n DESC, customer_id DESC) AS rn,
                  count(*) OVER (PARTITION BY periode, vin) AS customers,
                  sum(n) OVER (PARTITION BY periode, vin) AS total_count
           FROM counts)
SELECT periode, vin, CAST(customers AS BIGINT) AS customers, CAST(total_count AS BIGINT) AS total_count,
       customer_id AS winner_customer_id, CAST(n AS BIGINT) AS winner_count
FROM ranked WHERE rn = 1 AND customers >= 2
"""

# White space at both ends, as Unicode White_Space (RE2 has no such class).
WS_CLASS_SQL = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS_SQL}+|{WS_CLASS_SQL}+$', '', 'g')"


def clean_sql(expr: str) -> str:
    return f"replace(upper({strip_sql(expr)}), chr(10), ' ')"


CUSTOMER_SERVICE_YEARLY_SQL = f"""
WITH {_KNOWN_COUNTS_SQL},
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY periode, vin ORDER BY n DESC, customer_id DESC) AS rn
                           FROM counts) WHERE rn = 1),
names AS (SELECT id, name FROM (
            SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY
              CASE WHEN regexp_full_match(created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}')
                   THEN TRY_CAST(strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END DESC NULLS LAST,
              name DESC NULLS LAST) AS rn
            FROM customers_raw) WHERE rn = 1),
addr AS (SELECT customer_id, {clean_sql('address')} AS address FROM (
            SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY id DESC, file_name) AS rn
            FROM customer_address) WHERE rn = 1)
SELECT w.periode, w.vin, nm.name AS customer_name, a.address, CAST(w.n AS INTEGER) AS count_service,
       CASE WHEN w.n < 5 THEN 'LOW' WHEN w.n BETWEEN 5 AND 10 THEN 'MED' WHEN w.n > 10 THEN 'HIGH' END AS priority
FROM winners w JOIN names nm ON w.customer_id = nm.id LEFT JOIN addr a ON w.customer_id = a.customer_id
"""

PRIORITY_DISTRIBUTION_SQL = f"""
WITH mart AS ({CUSTOMER_SERVICE_YEARLY_SQL})
SELECT periode, priority, CAST(count(*) AS BIGINT) AS vehicles, CAST(sum(count_service) AS BIGINT) AS tickets
FROM mart GROUP BY 1, 2
"""

SALES_MONTHLY_INCREMENTAL_SQL = f"""
WITH touched AS (
  SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS periode FROM sales_raw
  WHERE invoice_date IS NOT NULL
    AND regexp_full_match(created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}')
    AND TRY_STRPTIME(created_at, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2026-07-01 00:00:00'),
fresh AS (SELECT * FROM ({SALES_MONTHLY_SQL}) WHERE periode IN (SELECT periode FROM touched))
SELECT periode, class, model, total_sales FROM fresh
UNION ALL
SELECT s.periode, s.class, s.model, s.total_sales FROM sales_monthly_stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.periode = s.periode AND f.class = s.class AND f.model = s.model)
"""

SALES_MONTHLY_UPSERT_SQL = f"""
WITH fresh AS ({SALES_MONTHLY_SQL})
SELECT periode, class, model, total_sales FROM fresh
UNION ALL
SELECT s.periode, s.class, s.model, s.total_sales FROM sales_monthly_stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.periode = s.periode AND f.class = s.class AND f.model = s.model)
"""


def mart_partition_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    marts = {"sales_monthly_stored": t.sales_monthly_stored, "service_yearly_stored": t.service_yearly_stored}
    return partition_sizes(TableStore(spark, workspace(spark, "partition-sizes")), marts)


def mart_refresh_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    yearly = customer_service_yearly(t.after_sales_raw, t.customers_raw, t.customer_address)
    return refresh_changes(sales_monthly(t.sales_raw), t.sales_monthly_stored, SALES_KEY, "sales_monthly_stored").unionByName(
        refresh_changes(yearly, t.service_yearly_stored, SERVICE_KEY, "service_yearly_stored")
    )
