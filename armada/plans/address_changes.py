"""Keep the yearly service mart current while address files arrive.

A new address changes only the mart rows of its customer.  So the stored mart also names
the customer of each row, and a helper table beside it holds the current address of every
customer.  Both are stored in buckets by customer, so a batch of addresses reads and
rewrites only the buckets of its customers, and in them only the rows that changed get
a new stamp.

Files that were loaded in error can be withdrawn, which changes the mart in the same way.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.contracts import CUSTOMER_SERVICE_YEARLY
from armada.operators import latest_per_key, upsert
from armada.plans.ingest import ADDRESS, QUARANTINE, ingest_lines, judged_lines, stored_addresses
from armada.plans.marts import SERVICE_KEY, customer_names, service_winners, yearly_mart_rows
from armada.session import run_timestamp, timestamp_literal, workspace
from armada.sinks import Release, TableStore
from armada.sources import RegionDictionary, Tables, daily_file_name, load_region_dictionary

SERVICE_MART = CUSTOMER_SERVICE_YEARLY.name
CURRENT = "current_addresses"
BUCKETS = 64


def customer_bucket(customer_id: str = "customer_id") -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(BUCKETS)).cast("int").alias("bucket")


def current_addresses(addresses: DataFrame) -> DataFrame:
    """(customer_id, id, address, bucket): the row with each customer's highest id."""
    rows = addresses.select("customer_id", "id", "address")
    return latest_per_key(rows, ["customer_id"], [F.col("id").desc()]).select("*", customer_bucket())


def fill_service_mart(
    store: TableStore, after_sales_raw: DataFrame, customers_raw: DataFrame, stored: DataFrame, run_ts: _dt.datetime | None = None
) -> None:
    """Refresh the whole mart from the tickets, and store the helper table.

    ``stored`` is the mart before; of it, keys without tickets stay.
    """
    names = customer_names(customers_raw).withColumnsRenamed({"id": "customer_id", "name": "customer_name"})
    with store.release() as release:
        current = release.replace(CURRENT, current_addresses(stored_addresses(store)), "bucket")
        customers = names.join(current.select("customer_id", "address"), "customer_id", "left")
        winners = service_winners(after_sales_raw, customers)
        rows = store.stage(yearly_mart_rows(winners, run_ts, "customer_id", customer_bucket()), "service-rows")
        # Rows without a customer share a bucket that no address touches.
        nobody = F.lit(None).cast(rows.schema["customer_id"].dataType).alias("customer_id")
        before = stored.select(*CUSTOMER_SERVICE_YEARLY.schema.fieldNames(), nobody, F.lit(-1).alias("bucket"))
        release.replace(SERVICE_MART, upsert(before, rows, SERVICE_KEY), "bucket")


def follows_addresses(store: TableStore) -> bool:
    """Whether the store has a mart that :func:`apply_addresses` can change."""
    return store.exists(CURRENT) and store.exists(SERVICE_MART) and "customer_id" in store.read(SERVICE_MART).columns


def apply_addresses(store: TableStore, run: str, run_ts: _dt.datetime | None = None) -> None:
    """Bring the addresses that ``run`` stored into the mart.

    The result is that of a full refresh, but for the stamps of rows that did not change.
    Applying a run twice changes nothing.
    """
    arrived = store.stage(current_addresses(store.read(ADDRESS, only=[run])), "arrived-addresses")
    buckets = [f"bucket={b}" for (b,) in arrived.select("bucket").distinct().collect()]
    before = store.read(CURRENT, only=buckets)
    newest = before.groupBy("customer_id").agg(F.max("id").alias("last_id"))
    changed = arrived.join(newest, "customer_id", "left").where(F.col("last_id").isNull() | (F.col("id") >= F.col("last_id")))
    changed = changed.select(*before.columns)
    with store.release() as release:
        release.replace_partitions(CURRENT, upsert(before, changed, ["customer_id"]), "bucket")
        _change_mart(store, release, changed, buckets, run_ts)


def with_new_addresses(mart: DataFrame, changed: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The mart with the ``address`` of changed customers upserted into their rows.

    An address adds no vehicle, so every key is stored already and one join by
    customer does it.  Rows of other customers keep their stamp.
    """
    new = changed.select("customer_id", F.col("address").alias("_address"), F.lit(True).alias("_changed"))
    values = {"address": F.col("_address"), "last_updated": timestamp_literal(run_timestamp(run_ts))}
    met = mart.join(new, "customer_id", "left")
    return met.withColumns({c: F.when(F.col("_changed"), v).otherwise(F.col(c)) for c, v in values.items()}).select(*mart.columns)


def _change_mart(store: TableStore, release: Release, changed: DataFrame, buckets: list[str], run_ts: _dt.datetime | None) -> None:
    """Give the mart rows of customers their changed ``address``."""
    mart = store.read(SERVICE_MART, only=buckets)
    release.replace_partitions(SERVICE_MART, with_new_addresses(mart, changed, run_ts), "bucket")


def withdraw_files(
    store: TableStore, delivered: DataFrame, dictionary: RegionDictionary, names: list[str], run_ts: _dt.datetime | None = None
) -> DataFrame:
    """Store the address table as if the files ``names`` had never arrived.

    ``delivered`` has the lines of all landing files, as the archive holds them.  The other files are
    judged anew: one that was rejected for ids of a withdrawn file is now loaded, and may
    block another.  Address table, quarantine and mart change in one commit.

    Returns the customers whose current address changes, with the id and address of the row
    before and after; null where there is none.  Withdrawing again changes nothing.
    """
    _, accepted, rejected = judged_lines(store, delivered.where(~F.col("file_name").isin(names)), dictionary)
    before = current_addresses(stored_addresses(store)).select("customer_id", F.col("id").alias("old_id"), F.col("address").alias("old_address"))
    with store.release() as release:
        addresses = release.replace(ADDRESS, accepted)
        release.replace(QUARANTINE, rejected)
        after = release.replace(CURRENT, current_addresses(addresses), "bucket")
        both = before.join(after.select("customer_id", F.col("id").alias("new_id"), F.col("address").alias("new_address")), "customer_id", "full")
        same = F.col("old_id").eqNullSafe(F.col("new_id")) & F.col("old_address").eqNullSafe(F.col("new_address"))
        changes = store.stage(both.where(~same), "changed-addresses")
        if store.exists(SERVICE_MART):
            changed = changes.select("customer_id", F.col("new_address").alias("address"), customer_bucket())
            buckets = [f"bucket={b}" for (b,) in changed.select("bucket").distinct().collect()]
            _change_mart(store, release, changed, buckets, run_ts)
    return changes


# -- jobs over a folder of tables ----------------------------------------------
WITHDRAWN_DAYS = (_dt.date(2026, 8, 30), _dt.date(2026, 9, 7))


def withdraw_address_files_job(spark: SparkSession, folder: str, days: tuple[_dt.date, _dt.date] = WITHDRAWN_DAYS) -> DataFrame:
    """Load all files and fill the mart, then withdraw the files of the first to the last of ``days``."""
    t, store = Tables(spark, folder), TableStore(spark, workspace(spark, "withdrawal"))
    dictionary = load_region_dictionary(t.region_keywords)
    ingest_lines(store, t.customer_address, dictionary)
    fill_service_mart(store, t.after_sales_raw, t.customers_raw, t.service_yearly_stored)
    names = [daily_file_name(days[0] + _dt.timedelta(n)) for n in range((days[1] - days[0]).days + 1)]
    return withdraw_files(store, t.customer_address, dictionary, names)
