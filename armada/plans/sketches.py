"""Approximate dashboards: one pass, bounded memory per group, mergeable.

At 100 TB the exact versions need a shuffle of every distinct value; the
sketches shuffle one small summary per group and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.functions import clean_text, map_region, month_of, normal_model, parse_grouped_int, year_of
from armada.operators.components import connected_components
from armada.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from armada.sources import RegionDictionary, Tables, load_region_dictionary


def approx_distinct_vins_per_month(after_sales_raw: DataFrame) -> DataFrame:
    return (
        after_sales_raw.where(F.col("service_date").isNotNull())
        .groupBy(month_of(F.col("service_date")).alias("periode"), normal_model(F.col("model")).alias("model"))
        .agg(approx_distinct("vin").alias("vins"))
    )


def approx_distinct_customers_per_city(lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    city = map_region(clean_text(F.col("city")), dictionary.prefixes("city"), dictionary.qualifiers("city"))
    return lines.groupBy(city.alias("city")).agg(approx_distinct("customer_id").alias("customers"))


def approx_price_quantiles_per_model(sales_raw: DataFrame) -> DataFrame:
    priced = sales_raw.select(
        year_of(F.col("invoice_date")).alias("year"),
        normal_model(F.col("model")).alias("model"),
        parse_grouped_int(F.col("price")).alias("price"),
    ).where(F.col("year").isNotNull() & F.col("price").isNotNull())
    q = approx_quantiles("price", [0.25, 0.5, 0.75])
    return priced.groupBy("year", "model").agg(F.count("*").alias("sales"), q.alias("_q")).select(
        "year",
        "model",
        "sales",
        F.col("_q")[0].cast("bigint").alias("p25"),
        F.col("_q")[1].cast("bigint").alias("p50"),
        F.col("_q")[2].cast("bigint").alias("p75"),
    )


def approx_top_customers_by_services(after_sales_raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    # Error bound 0.05% of all tickets, half the 0.1% the report promises.
    return heavy_hitters(after_sales_raw.select("customer_id"), "customer_id", min_share, max_error=0.0005).select(
        "customer_id", F.col("estimated").cast("bigint").alias("estimated_tickets")
    )


def customer_clusters_by_shared_vin(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Customers linked by a vin text they bought or serviced, in components
    of two or more customers."""
    pairs = sales_raw.select("customer_id", "vin").unionByName(after_sales_raw.select("customer_id", "vin"))
    comp = connected_components(pairs, "customer_id", "vin")
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


# -- jobs over a folder of tables ----------------------------------------------
def approx_distinct_vins_per_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_vins_per_month(Tables(spark, folder).after_sales_raw)


def approx_distinct_customers_per_city_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_distinct_customers_per_city(t.customer_address, load_region_dictionary(t.region_keywords))


def approx_price_quantiles_per_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles_per_model(Tables(spark, folder).sales_raw)


def approx_top_customers_by_services_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_customers_by_services(Tables(spark, folder).after_sales_raw)


def customer_clusters_by_shared_vin_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_clusters_by_shared_vin(t.sales_raw, t.after_sales_raw)
