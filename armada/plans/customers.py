"""Customers and their vehicles: who they are, where they live, what they drive.

* ``customer_master``: one current record per customer;
* ``vehicle_current_contact``: whom to call about each vehicle;
* ``sales_by_region``: vehicles sold where their buyers live now;
* ``service_retention``: sold vehicles that still come in for service.

Vehicles are compared by :func:`vehicle_form`.  Rows are reduced to one per
customer, vehicle or day before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.functions import parse_date_multi, parse_datetime_text, parse_grouped_int, strip_white_space, year_of
from armada.operators import hot_keys, latest_per_key, spread_join
from armada.plans.regions import map_regions
from armada.sources import RegionDictionary, Tables, load_region_dictionary

OWNERSHIP_DAYS = 365


def vehicle_form(vin: str = "vin") -> Column:
    """Vehicle id without white space at its ends, upper-cased."""
    return F.upper(strip_white_space(vin))


def current_addresses(lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """(customer_id, address, city, province): the version with the highest id
    (then the smallest file name), cleaned and mapped; nulls stay null."""
    latest = latest_per_key(
        lines.select("customer_id", "id", "file_name", "address", "city", "province"),
        ["customer_id"],
        [F.col("id").desc(), F.col("file_name").asc()],
    )
    return map_regions(latest, dictionary).select("customer_id", "address", "city", "province")


def customer_master(customers_raw: DataFrame, lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """One row per customer id with name, birth date and current address.

    The name comes from the latest row, the birth date from the latest row on
    which it can be read, so a later slip does not erase a good date.
    """
    seen, dob = parse_datetime_text(F.col("created_at")), parse_date_multi(F.col("dob"))
    read = customers_raw.select(F.col("id").alias("customer_id"), "name", dob.alias("dob"), seen.alias("_seen"))
    people = read.groupBy("customer_id").agg(
        F.max(F.struct("_seen", "name")).alias("_name"),
        F.max(F.when(F.col("dob").isNotNull(), F.struct("_seen", "dob"))).alias("_dob"),
    )
    people = people.select("customer_id", F.col("_name.name").alias("name"), F.col("_dob.dob").alias("dob"))
    return people.join(current_addresses(lines, dictionary), "customer_id", "left")


def vehicle_current_contact(sales_raw: DataFrame, after_sales_raw: DataFrame, master: DataFrame) -> DataFrame:
    """Per vehicle sold or serviced, the known customer last seen with it.

    Sightings without a date count as oldest; ties go to the highest customer
    id.  Vehicles seen with unknown customers only keep a row of nulls.
    """
    sightings = sales_raw.select(vehicle_form().alias("vin"), "customer_id", F.col("invoice_date").alias("seen")).unionByName(
        after_sales_raw.select(vehicle_form().alias("vin"), "customer_id", F.col("service_date").alias("seen"))
    )
    pairs = sightings.groupBy("vin", "customer_id").agg(F.max("seen").alias("seen"))
    known = spread_join(pairs, master.withColumn("known", F.lit(True)), "customer_id", hot_keys(after_sales_raw, "customer_id"), "left")
    contact = F.struct("seen", "customer_id", "name", "address", "city", "province")
    last = known.groupBy("vin").agg(F.max(F.when(F.col("known"), contact)).alias("last"))
    return last.select(
        "vin", "last.customer_id", F.col("last.seen").alias("last_seen"), F.col("last.name").alias("customer_name"), "last.address", "last.city", "last.province"
    )


def sales_by_region(sales_raw: DataFrame, lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """Vehicles, buyers and revenue per year and the buyer's current region.

    Sales without a readable price or a date are left out; buyers without an
    address form the null region.
    """
    sales = sales_raw.select(year_of(F.col("invoice_date")).alias("year"), "vin", "customer_id", parse_grouped_int(F.col("price")).alias("price"))
    sold = sales.where("year is not null and price is not null").groupBy("year", "vin", "customer_id").agg(F.sum("price").alias("price"))
    regions = current_addresses(lines, dictionary).select("customer_id", "province", "city")
    return sold.join(regions, "customer_id", "left").groupBy("year", "province", "city").agg(
        F.count_distinct("vin").alias("vehicles"), F.count_distinct("customer_id").alias("buyers"), F.sum("price").alias("revenue")
    )


def service_retention(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Share of each year's sold vehicles serviced in each year of ownership.

    Ownership years have 365 days from the first sale; a vehicle counts for
    those that ended by the latest ticket of all.
    """
    latest = after_sales_raw.agg(F.max("service_date")).scalar()
    complete = F.floor((F.datediff(latest, "sold_on") + 1) / OWNERSHIP_DAYS).cast("int")
    sold = sales_raw.where("invoice_date is not null").groupBy(vehicle_form().alias("vin")).agg(F.min("invoice_date").alias("sold_on"))
    sold = sold.withColumns({"cohort": year_of(F.col("sold_on")), "complete": complete}).where("complete > 0")
    sizes = sold.groupBy("cohort", "complete").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("ownership_year", F.explode(F.sequence(F.lit(0), F.col("complete") - 1)))
    vehicles = sizes.groupBy("cohort", "ownership_year").agg(F.sum("n").alias("vehicles"))

    visits = after_sales_raw.where("service_date is not null").select(vehicle_form().alias("vin"), "service_date").distinct()
    owned = F.floor(F.datediff("service_date", "sold_on") / OWNERSHIP_DAYS).cast("int")
    years = visits.join(sold, "vin").withColumn("ownership_year", owned).where("ownership_year >= 0 and ownership_year < complete")
    served = years.select("cohort", "ownership_year", "vin").distinct().groupBy("cohort", "ownership_year").agg(F.count("*").alias("served"))
    return vehicles.join(served, ["cohort", "ownership_year"], "left").select(
        "cohort", "ownership_year", "vehicles", F.coalesce("served", F.lit(0)).cast("long").alias("served")
    ).withColumn("retention", F.col("served") / F.col("vehicles"))


# -- jobs over a folder of tables ----------------------------------------------
def customer_master_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_master(t.customers_raw, t.customer_address, load_region_dictionary(t.region_keywords))


def vehicle_current_contact_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return vehicle_current_contact(t.sales_raw, t.after_sales_raw, customer_master_job(spark, folder))


def sales_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_by_region(t.sales_raw, t.customer_address, load_region_dictionary(t.region_keywords))


def service_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return service_retention(t.sales_raw, t.after_sales_raw)
