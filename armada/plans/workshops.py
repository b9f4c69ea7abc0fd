"""Workshop demand: service tickets by the region where the customer lived at the time.

A ticket takes the address version with the highest id that had landed by its service
date.  Versions are first reduced to one row per customer and landing day, so that even a
fleet operator who sends many addresses is a short list of stays.  Each ticket is then
matched with the stay it falls in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armada.functions import month_of
from armada.operators import hot_keys, latest_per_key, spread_join
from armada.plans.regions import landing_day, map_regions
from armada.sources import RegionDictionary, Tables, load_region_dictionary


def address_versions(lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """(customer_id, id, day, city, province) of each version, as first delivered.

    Only files named for a day count.
    """
    dated = F.col("file_name").rlike(r"^customer_address_\d{8}\.csv$")
    landed = lines.where(dated).withColumn("day", landing_day(F.col("file_name"))).where("day is not null")
    order = [F.col(c).asc() for c in ("day", "city", "province")]
    first = latest_per_key(landed.select("customer_id", "id", "day", "address", "city", "province"), ["customer_id", "id"], order)
    return map_regions(first, dictionary).select("customer_id", "id", "day", "city", "province")


def region_stays(versions: DataFrame) -> DataFrame:
    """Where each customer lived from the day a version ``landed`` ``until`` the next one did.

    ``known`` is the version with the highest id by then.  The ``earliest`` stay also stands
    for the time before, with the lowest id of all as ``assumed`` version.
    """
    version = F.struct("id", "province", "city")
    days = versions.groupBy("customer_id", F.col("day").alias("landed")).agg(F.max(version).alias("newest"), F.min(version).alias("oldest"))
    customer = Window.partitionBy("customer_id")
    in_order = customer.orderBy("landed")
    return days.select(
        "customer_id",
        "landed",
        F.lead("landed").over(in_order).alias("until"),
        F.lag("landed").over(in_order).isNull().alias("earliest"),
        F.max("newest").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("known"),
        F.min("oldest").over(customer).alias("first"),
    )


def services_by_region(after_sales_raw: DataFrame, lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """Tickets, vehicles and assumed regions per month, province and city.

    If no version had landed by the service date, the lowest id is assumed.
    Customers without a version have a null region.
    """
    tickets = after_sales_raw.where("service_date is not null").select("service_ticket", "vin", "customer_id", F.col("service_date").alias("day"))
    tickets = tickets.dropDuplicates(["service_ticket"]).where("customer_id is not null")
    stays = region_stays(address_versions(lines, dictionary))
    met = spread_join(tickets, stays, "customer_id", hot_keys(after_sales_raw, "customer_id"), "left")
    during = (F.col("earliest") | (F.col("day") >= F.col("landed"))) & F.coalesce(F.col("day") < F.col("until"), F.lit(True))
    assumed = F.col("day") < F.col("landed")
    lived = F.when(assumed, F.col("first")).otherwise(F.col("known"))
    return met.where(F.col("landed").isNull() | during).groupBy(
        month_of(F.col("day")).alias("periode"), lived["province"].alias("province"), lived["city"].alias("city")
    ).agg(F.count("*").alias("tickets"), F.count_distinct("vin").alias("vehicles"), F.count_if(assumed).alias("assumed"))


def services_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return services_by_region(t.after_sales_raw, t.customer_address, load_region_dictionary(t.region_keywords))
