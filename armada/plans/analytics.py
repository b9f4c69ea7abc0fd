"""Sales and service analytics over the raw tables.

Model names are normalised (white space stripped at both ends,
upper-cased) and prices read with dots removed.  Aggregations run before
windows, so every window sees one row per group, not one row per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armada.functions import month_of, normal_model, parse_grouped_int, year_of
from armada.sources import Tables

TOP_MODELS = 5
TOP_CUSTOMERS = 10


def normalised_sales(sales_raw: DataFrame) -> DataFrame:
    """Sales with a date, normalised model and integer price (maybe null)."""
    return sales_raw.where(F.col("invoice_date").isNotNull()).select(
        "vin",
        "customer_id",
        "invoice_date",
        year_of(F.col("invoice_date")).alias("year"),
        month_of(F.col("invoice_date")).alias("periode"),
        normal_model(F.col("model")).alias("model"),
        parse_grouped_int(F.col("price")).alias("price"),
    )


def top_models_by_revenue(sales_raw: DataFrame, top: int = TOP_MODELS) -> DataFrame:
    """Per year, the models with the highest revenue (ties to the smaller text)."""
    per_model = (
        normalised_sales(sales_raw)
        .where(F.col("price").isNotNull())
        .groupBy("year", "model")
        .agg(F.sum("price").cast("bigint").alias("revenue"), F.count("*").alias("sales"))
    )
    w = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("model").asc())
    return (
        per_model.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("year", F.col("rank").cast("int"), "model", "revenue", "sales")
    )


def monthly_revenue_running_total(sales_raw: DataFrame) -> DataFrame:
    """Monthly revenue per model with a year-to-date running total."""
    monthly = (
        normalised_sales(sales_raw)
        .where(F.col("price").isNotNull())
        .groupBy("year", "periode", "model")
        .agg(F.sum("price").cast("bigint").alias("revenue"))
    )
    w = Window.partitionBy("year", "model").orderBy("periode").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("periode", "model", "revenue", F.sum("revenue").over(w).cast("bigint").alias("ytd_revenue"))


def yoy_sales_growth(sales_raw: DataFrame) -> DataFrame:
    """Units (distinct vins) and revenue per (year, model) against the year before."""
    yearly = (
        normalised_sales(sales_raw)
        .groupBy("year", "model")
        .agg(
            F.countDistinct("vin").alias("units"),
            F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("revenue"),
        )
    )
    w = Window.partitionBy("model").orderBy("year")
    prev_year = F.lag("year").over(w)
    is_prev = prev_year == (F.col("year").cast("int") - 1).cast("string")
    out = yearly.select(
        "year",
        "model",
        "units",
        "revenue",
        F.when(is_prev, F.lag("units").over(w)).alias("prev_units"),
        F.when(is_prev, F.lag("revenue").over(w)).alias("prev_revenue"),
    )
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("revenue") / F.col("prev_revenue") - 1,
    )
    return out.withColumn("revenue_growth", growth.cast("double"))


def service_gap_days(after_sales_raw: DataFrame) -> DataFrame:
    """Per vehicle with two or more visit days: count and gaps between visits."""
    visits = after_sales_raw.where(F.col("service_date").isNotNull()).select("vin", "service_date").distinct()
    w = Window.partitionBy("vin").orderBy("service_date")
    gaps = visits.withColumn("gap", F.datediff(F.col("service_date"), F.lag("service_date").over(w)))
    return (
        gaps.groupBy("vin")
        .agg(
            F.count("*").alias("visits"),
            F.min("gap").cast("int").alias("min_gap"),
            F.max("gap").cast("int").alias("max_gap"),
            F.avg("gap").cast("double").alias("mean_gap"),
        )
        .where(F.col("visits") >= 2)
    )


def first_service_after_sale(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Per sold vehicle: first service on or after its earliest invoice date.

    Tickets are reduced to distinct (vin, date) before the join, so a
    vehicle with thousands of tickets contributes one row per visit day.
    """
    sold = (
        sales_raw.where(F.col("invoice_date").isNotNull())
        .groupBy("vin")
        .agg(F.min("invoice_date").alias("sold_on"))
    )
    visits = after_sales_raw.where(F.col("service_date").isNotNull()).select("vin", "service_date").distinct()
    first = (
        sold.join(visits, "vin")
        .where(F.col("service_date") >= F.col("sold_on"))
        .groupBy("vin")
        .agg(F.min("service_date").alias("first_service"))
    )
    return sold.join(first, "vin", "left").select(
        "vin",
        "sold_on",
        "first_service",
        F.datediff(F.col("first_service"), F.col("sold_on")).cast("int").alias("days"),
    )


def fleet_share_of_services(after_sales_raw: DataFrame, top: int = TOP_CUSTOMERS) -> DataFrame:
    """Per year, the busiest customers and their share of the year's tickets.

    The rank filter lets Spark keep only the top rows per year in each map
    task before the shuffle (partial ``WindowGroupLimit``).
    """
    per_customer = (
        after_sales_raw.where(F.col("service_date").isNotNull())
        .groupBy(year_of(F.col("service_date")).alias("year"), "customer_id")
        .agg(F.count("*").alias("tickets"))
    )
    totals = per_customer.groupBy("year").agg(F.sum("tickets").alias("year_tickets"))
    w = Window.partitionBy("year").orderBy(F.col("tickets").desc(), F.col("customer_id").asc())
    ranked = per_customer.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(totals, "year").select(
        "year",
        F.col("rank").cast("int"),
        "customer_id",
        "tickets",
        (F.col("tickets") / F.col("year_tickets")).cast("double").alias("share"),
    )


def customer_value_summary(customers_raw: DataFrame, sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Per known customer: vehicles, money spent, tickets and last service.

    Each fact table is aggregated by customer first; the joins then see
    one row per customer on each side.
    """
    ids = customers_raw.select(F.col("id").alias("customer_id")).distinct()
    bought = sales_raw.groupBy("customer_id").agg(
        F.countDistinct("vin").alias("vehicles"),
        F.sum(parse_grouped_int(F.col("price"))).alias("spent"),
    )
    serviced = after_sales_raw.groupBy("customer_id").agg(
        F.count("*").alias("tickets"), F.max("service_date").alias("last_service")
    )
    return (
        ids.join(bought, "customer_id", "left")
        .join(serviced, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"),
            F.coalesce("spent", F.lit(0)).cast("bigint").alias("spent"),
            F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
            "last_service",
        )
    )


def service_type_mix(after_sales_raw: DataFrame) -> DataFrame:
    """Tickets per (year, model, service type) and share within (year, model)."""
    per_type = (
        after_sales_raw.where(F.col("service_date").isNotNull())
        .groupBy(
            year_of(F.col("service_date")).alias("year"),
            normal_model(F.col("model")).alias("model"),
            "service_type",
        )
        .agg(F.count("*").alias("tickets"))
    )
    w = Window.partitionBy("year", "model")
    return per_type.withColumn("share", (F.col("tickets") / F.sum("tickets").over(w)).cast("double"))


def vehicles_per_customer(sales_raw: DataFrame) -> DataFrame:
    """How many buyers own exactly n distinct vehicles."""
    return (
        sales_raw.groupBy("customer_id")
        .agg(F.countDistinct("vin").alias("vehicles"))
        .groupBy("vehicles")
        .agg(F.count("*").alias("customers"))
    )


# -- jobs over a folder of tables ----------------------------------------------
def top_models_by_revenue_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_models_by_revenue(Tables(spark, folder).sales_raw)


def monthly_revenue_running_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue_running_total(Tables(spark, folder).sales_raw)


def yoy_sales_growth_per_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return yoy_sales_growth(Tables(spark, folder).sales_raw)


def service_gap_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return service_gap_days(Tables(spark, folder).after_sales_raw)


def first_service_after_sale_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return first_service_after_sale(t.sales_raw, t.after_sales_raw)


def fleet_share_of_services_job(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_share_of_services(Tables(spark, folder).after_sales_raw)


def customer_value_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_value_summary(t.customers_raw, t.sales_raw, t.after_sales_raw)


def service_type_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return service_type_mix(Tables(spark, folder).after_sales_raw)


def vehicles_per_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    return vehicles_per_customer(Tables(spark, folder).sales_raw)


# -- reference SQL (DuckDB) for tests ------------------------------------------
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_MODEL_SQL = f"upper(regexp_replace(model, '^{_WS}+|{_WS}+$', '', 'g'))"
_PRICE_SQL = "TRY_CAST(trim(replace(price, '.', '')) AS BIGINT)"

TOP_MODELS_BY_REVENUE_SQL = f"""
WITH m AS (SELECT strftime(invoice_date, '%Y') AS year, {_MODEL_SQL} AS model, CAST(sum(p) AS BIGINT) AS revenue,
                  CAST(count(*) AS BIGINT) AS sales
           FROM (SELECT *, {_PRICE_SQL} AS p FROM sales_raw) WHERE p IS NOT NULL AND invoice_date IS NOT NULL
           GROUP BY 1, 2)
SELECT year, CAST(rank AS INTEGER) AS rank, model, revenue, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, model ASC) AS rank FROM m) WHERE rank <= 5
"""

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH m AS (SELECT strftime(invoice_date, '%Y-%m') AS periode, {_MODEL_SQL} AS model, CAST(sum(p) AS BIGINT) AS revenue
           FROM (SELECT *, {_PRICE_SQL} AS p FROM sales_raw) WHERE p IS NOT NULL AND invoice_date IS NOT NULL
           GROUP BY 1, 2)
SELECT periode, model, revenue,
       CAST(sum(revenue) OVER (PARTITION BY substr(periode, 1, 4), model ORDER BY periode) AS BIGINT) AS ytd_revenue
FROM m
"""

SERVICE_GAP_DAYS_SQL = """
WITH v AS (SELECT DISTINCT vin, service_date FROM after_sales_raw WHERE service_date IS NOT NULL),
g AS (SELECT vin, date_diff('day', lag(service_date) OVER (PARTITION BY vin ORDER BY service_date), service_date) AS gap FROM v)
SELECT vin, CAST(count(*) AS BIGINT) AS visits, CAST(min(gap) AS INTEGER) AS min_gap, CAST(max(gap) AS INTEGER) AS max_gap,
       avg(gap) AS mean_gap
FROM g GROUP BY vin HAVING count(*) >= 2
"""

FIRST_SERVICE_AFTER_SALE_SQL = """
WITH s AS (SELECT vin, min(invoice_date) AS sold_on FROM sales_raw WHERE invoice_date IS NOT NULL GROUP BY vin)
SELECT s.vin, s.sold_on, min(a.service_date) AS first_service,
       CAST(date_diff('day', s.sold_on, min(a.service_date)) AS INTEGER) AS days
FROM s LEFT JOIN after_sales_raw a ON a.vin = s.vin AND a.service_date >= s.sold_on
GROUP BY s.vin, s.sold_on
"""

FLEET_SHARE_OF_SERVICES_SQL = """
WITH c AS (SELECT strftime(service_date, '%Y') AS year, customer_id, count(*) AS tickets
           FROM after_sales_raw WHERE service_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY tickets DESC, customer_id ASC) AS rank,
             sum(tickets) OVER (PARTITION BY year) AS total FROM c)
SELECT year, CAST(rank AS INTEGER) AS rank, customer_id, CAST(tickets AS BIGINT) AS tickets,
       CAST(tickets AS DOUBLE) / total AS share
FROM r WHERE rank <= 10
"""

CUSTOMER_VALUE_SUMMARY_SQL = f"""
WITH ids AS (SELECT DISTINCT id AS customer_id FROM customers_raw),
b AS (SELECT customer_id, count(DISTINCT vin) AS vehicles, sum({_PRICE_SQL}) AS spent FROM sales_raw GROUP BY 1),
s AS (SELECT customer_id, count(*) AS tickets, max(service_date) AS last_service FROM after_sales_raw GROUP BY 1)
SELECT ids.customer_id, CAST(coalesce(vehicles, 0) AS BIGINT) AS vehicles, CAST(coalesce(spent, 0) AS BIGINT) AS spent,
       CAST(coalesce(tickets, 0) AS BIGINT) AS tickets, last_service
FROM ids LEFT JOIN b USING (customer_id) LEFT JOIN s USING (customer_id)
"""

SERVICE_TYPE_MIX_SQL = f"""
WITH t AS (SELECT strftime(service_date, '%Y') AS year, {_MODEL_SQL} AS model, service_type, count(*) AS tickets
           FROM after_sales_raw WHERE service_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, model, service_type, CAST(tickets AS BIGINT) AS tickets,
       CAST(tickets AS DOUBLE) / sum(tickets) OVER (PARTITION BY year, model) AS share
FROM t
"""

VEHICLES_PER_CUSTOMER_SQL = """
SELECT CAST(n AS BIGINT) AS vehicles, CAST(count(*) AS BIGINT) AS customers
FROM (SELECT customer_id, count(DISTINCT vin) AS n FROM sales_raw GROUP BY 1) GROUP BY 1
"""

YOY_SALES_GROWTH_SQL = f"""
WITH y AS (SELECT strftime(invoice_date, '%Y') AS year, {_MODEL_SQL} AS model, count(DISTINCT vin) AS units,
                  coalesce(sum({_PRICE_SQL}), 0) AS revenue
           FROM sales_raw WHERE invoice_date IS NOT NULL GROUP BY 1, 2)
SELECT y.year, y.model, CAST(y.units AS BIGINT) AS units, CAST(y.revenue AS BIGINT) AS revenue,
       CAST(p.units AS BIGINT) AS prev_units, CAST(p.revenue AS BIGINT) AS prev_revenue,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0 THEN y.revenue / p.revenue - 1 END AS revenue_growth
FROM y LEFT JOIN y p ON p.model = y.model AND CAST(p.year AS INTEGER) = CAST(y.year AS INTEGER) - 1
"""
