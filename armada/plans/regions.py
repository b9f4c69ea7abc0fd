"""Address text cleaning, region standardisation and address history.

Every address line is cleaned (white space stripped at both ends,
upper-cased, line feeds turned into spaces) and its city and province are
reduced to "place keyword + direction keyword" by the region dictionary.
The whole mapping is a projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armada.functions import clean_text, first_keyword, map_region
from armada.operators import latest_per_key
from armada.sources import RegionDictionary, Tables, dictionary_lists, load_region_dictionary

FIELDS = ("city", "province")
#: A customer's versions are put in order by chunks of this many ids, so none is sorted whole by one task.
CHUNK_IDS = 1_000_000


def clean_address_text(lines: DataFrame) -> DataFrame:
    """Address, city and province cleaned; one row per line, repeats kept."""
    return lines.withColumns({c: clean_text(F.col(c)) for c in ("address", "city", "province")})


def map_regions(lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """Clean the text, then map city and province by the dictionary."""
    cleaned = clean_address_text(lines)
    return cleaned.withColumns(
        {f: map_region(F.col(f), dictionary.prefixes(f), dictionary.qualifiers(f)) for f in FIELDS}
    )


def keyword_hits(lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """Per line and field: cleaned text, prefix and qualifier found, mapped text."""
    parts = []
    for f in FIELDS:
        cleaned = clean_text(F.col(f))
        parts.append(
            lines.select(
                "customer_id",
                F.lit(f).alias("field"),
                cleaned.alias("cleaned"),
            )
            .withColumn("prefix", first_keyword(F.col("cleaned"), dictionary.prefixes(f)))
            .withColumn("qualifier", first_keyword(F.col("cleaned"), dictionary.qualifiers(f)))
        )
    out = parts[0].unionByName(parts[1])
    return out.withColumn(
        "mapped",
        F.coalesce(F.concat(F.col("prefix"), F.lit(" "), F.col("qualifier")), F.col("cleaned")),
    )


def first_keyword_report(lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """Per distinct cleaned city and province text: keywords found and mapping."""
    return (
        keyword_hits(lines, dictionary)
        .where(F.col("cleaned").isNotNull())
        .select("field", "cleaned", "prefix", "qualifier", "mapped")
        .distinct()
    )


def region_mapping_summary(lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """Lines and distinct customers per mapped (city, province) pair."""
    cleaned = clean_address_text(lines)
    found = {}
    for f in FIELDS:
        found[f] = F.concat(
            first_keyword(F.col(f), dictionary.prefixes(f)), F.lit(" "),
            first_keyword(F.col(f), dictionary.qualifiers(f)),
        )
    mapped = cleaned.select(
        "customer_id",
        *[F.coalesce(found[f], F.col(f)).alias(f) for f in FIELDS],
        *[found[f].isNotNull().alias(f"mapped_{f}") for f in FIELDS],
    )
    return mapped.groupBy("city", "province").agg(
        F.count("*").alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        F.max("mapped_city").alias("mapped_city"),
        F.max("mapped_province").alias("mapped_province"),
    )


def unmapped_region_values(lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """Cleaned, non-empty values the mapping keeps because a keyword kind is missing."""
    return (
        keyword_hits(lines, dictionary)
        .where(
            F.col("cleaned").isNotNull() & (F.col("cleaned") != "")
            & (F.col("prefix").isNull() | F.col("qualifier").isNull())
        )
        .groupBy("field", "cleaned")
        .agg(
            F.count("*").alias("lines"),
            F.max(F.col("prefix").isNotNull()).alias("has_prefix"),
            F.max(F.col("qualifier").isNotNull()).alias("has_qualifier"),
        )
    )


def latest_address_per_customer(lines: DataFrame) -> DataFrame:
    """Current address of each customer: the version with the highest id
    (then the smallest file name), whatever its date or content."""
    latest = latest_per_key(
        lines.select("customer_id", "id", "address", "city", "province", "created_at", "file_name"),
        ["customer_id"],
        [F.col("id").desc(), F.col("file_name").asc()],
    )
    versions = lines.groupBy("customer_id").agg(F.countDistinct("id").alias("versions"))
    return latest.join(versions, "customer_id").select(
        "customer_id",
        F.col("id").alias("latest_id"),
        clean_text(F.col("address")).alias("address"),
        "city",
        "province",
        F.col("created_at").alias("created_at_text"),
        "versions",
    )


def landing_day(file_name_col) -> F.Column:
    """The yyyyMMdd of a landing file name as a date."""
    return F.try_to_date(F.regexp_extract(file_name_col, r"(\d{8})", 1), "yyyyMMdd")


def address_history_intervals(lines: DataFrame) -> DataFrame:
    """Each address version valid from its landing day until the next
    version of the customer lands; the highest id is current."""
    versions = latest_per_key(
        lines.select("customer_id", "id", "address", "file_name"), ["id"], [F.col("file_name").asc()]
    ).select("customer_id", "id", clean_text(F.col("address")).alias("address"),
             landing_day(F.col("file_name")).alias("valid_from"))
    versions = versions.withColumn("chunk", _chunk())
    version = F.struct("id", "valid_from")
    starts = versions.groupBy("customer_id", "chunk").agg(F.min(version).alias("first"))
    later = starts.select("customer_id", "chunk", F.lead("first").over(Window.partitionBy("customer_id").orderBy("chunk")).alias("later"))
    following = F.coalesce(F.lead(version).over(Window.partitionBy("customer_id", "chunk").orderBy("id")), F.col("later"))
    return versions.join(later, ["customer_id", "chunk"]).withColumn("next", following).select(
        "customer_id", "id", "address", "valid_from", F.col("next.valid_from").alias("valid_to"), F.col("next").isNull().alias("is_current")
    )


def _chunk() -> Column:
    return F.floor(F.col("id") / CHUNK_IDS)


def address_changes_per_customer(lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """How often a customer's city or province changes between versions.

    A version sent in several files counts once, as in the first file.  Mapped
    names are compared with the last known one; unknown (null or empty) names
    are no change.
    """
    first = latest_per_key(lines, ["customer_id", "id"], [F.col("file_name").asc(), F.col("city").asc(), F.col("province").asc()])
    known = map_regions(first, dictionary).select("customer_id", "id", *(F.nullif(F.col(f), F.lit("")).alias(f) for f in ("city", "province")))
    known = known.withColumn("chunk", _chunk())
    ends = known.groupBy("customer_id", "chunk").agg(*(F.max_by(f, F.when(F.col(f).isNotNull(), F.col("id"))).alias(f) for f in FIELDS))
    last = lambda f, *within: F.last(f, ignorenulls=True).over(Window.partitionBy(*within[:-1]).orderBy(within[-1]).rowsBetween(Window.unboundedPreceding, -1))
    earlier = ends.select("customer_id", "chunk", *(last(f, "customer_id", "chunk").alias(f"{f}_earlier") for f in FIELDS))
    before = {f: F.coalesce(last(f, "customer_id", "chunk", "id"), F.col(f"{f}_earlier")) for f in FIELDS}
    changed = {f"{f}_changed": F.coalesce(F.col(f) != before[f], F.lit(False)) for f in FIELDS}
    return known.join(earlier, ["customer_id", "chunk"]).withColumns(changed).groupBy("customer_id").agg(
        F.count("*").alias("versions"),
        F.count_if("city_changed").alias("city_changes"),
        F.count_if("province_changed").alias("province_changes"),
        F.count_if(F.col("city_changed") | F.col("province_changed")).alias("moves"),
    )


def customers_without_address(customers_raw: DataFrame, lines: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Known customers that never sent an address, with their ticket count."""
    ids = customers_raw.select(F.col("id").alias("customer_id")).distinct()
    never = ids.join(lines.select("customer_id"), "customer_id", "left_anti")
    tickets = after_sales_raw.groupBy("customer_id").agg(F.count("*").alias("tickets"))
    return never.join(tickets, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets")
    )


# -- jobs over a folder of tables ----------------------------------------------
def _dictionary(t: Tables) -> RegionDictionary:
    return load_region_dictionary(t.region_keywords)


def clean_address_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_address_text(Tables(spark, folder).customer_address).select("id", "address", "city", "province")


def map_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return map_regions(t.customer_address, _dictionary(t)).select("id", "city", "province")


def first_keyword_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return first_keyword_report(t.customer_address, _dictionary(t))


def load_region_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    return dictionary_lists(Tables(spark, folder).region_keywords)


def region_mapping_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return region_mapping_summary(t.customer_address, _dictionary(t))


def unmapped_region_values_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return unmapped_region_values(t.customer_address, _dictionary(t))


def latest_address_per_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_address_per_customer(Tables(spark, folder).customer_address)


def address_history_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    return address_history_intervals(Tables(spark, folder).customer_address)


def customers_without_address_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customers_without_address(t.customers_raw, t.customer_address, t.after_sales_raw)


# -- reference SQL (DuckDB) for tests ------------------------------------------
CUSTOMERS_WITHOUT_ADDRESS_SQL = """
WITH ids AS (SELECT DISTINCT id AS customer_id FROM customers_raw
             WHERE id NOT IN (SELECT customer_id FROM customer_address WHERE customer_id IS NOT NULL)),
t AS (SELECT customer_id, count(*) AS tickets FROM after_sales_raw GROUP BY 1)
SELECT ids.customer_id, CAST(coalesce(tickets, 0) AS BIGINT) AS tickets FROM ids LEFT JOIN t USING (customer_id)
"""


def address_changes_per_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return address_changes_per_customer(t.customer_address, _dictionary(t))
