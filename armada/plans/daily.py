"""The scheduled daily run: ingest the day's address file, then refresh
both marts from the raw tables by keyed upsert.  A rejected file stops the
run before any mart is touched."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.contracts import CUSTOMER_SERVICE_YEARLY, SALES_MONTHLY
from armada.operators import latest_per_key, upsert
from armada.plans.address_changes import SERVICE_MART, apply_addresses, fill_service_mart, follows_addresses
from armada.plans.ingest import (
    DEFAULT_RUN_DATE,
    RejectedFile,
    ingest_day_lines,
    ingest_lines,
    stored_addresses,
)
from armada.plans.marts import SALES_KEY, SERVICE_KEY, customer_service_yearly, refresh_entered_sales, refresh_mart, sales_monthly
from armada.session import run_timestamp, workspace
from armada.sinks import TableStore
from armada.sources import Tables, daily_file_name, load_region_dictionary

SALES_MART = SALES_MONTHLY.name


def stored_latest_addresses(addresses: DataFrame) -> DataFrame:
    """(customer_id, address) of each customer's highest stored id; the
    stored text is already cleaned."""
    return latest_per_key(addresses.select("customer_id", "id", "address"), ["customer_id"],
                          [F.col("id").desc()]).select("customer_id", "address")


def refresh_marts(
    store: TableStore,
    sales_raw: DataFrame,
    after_sales_raw: DataFrame,
    customers_raw: DataFrame,
    stored_sales: DataFrame | None = None,
    stored_service: DataFrame | None = None,
    run_ts: _dt.datetime | None = None,
) -> None:
    """Upsert both marts; the yearly mart takes addresses from the store's
    address table.  ``stored_*`` seed a mart the store does not hold yet."""
    run_ts = run_timestamp(run_ts)
    refresh_mart(store, SALES_MART, sales_monthly(sales_raw, run_ts), SALES_KEY,
                 stored=None if store.exists(SALES_MART) else stored_sales)
    yearly = customer_service_yearly(after_sales_raw, customers_raw, stored_latest_addresses(stored_addresses(store)), run_ts,
                                     addresses_are_latest=True)
    refresh_mart(store, SERVICE_MART, yearly, SERVICE_KEY,
                 stored=None if store.exists(SERVICE_MART) else stored_service)


def refresh_after_batch(store: TableStore, t: Tables, run: str, run_ts: _dt.datetime | None = None) -> None:
    """Refresh both marts after the address files of ``run`` were stored.

    The first time both are computed in full.  From then on only the mart rows of
    customers in the run change, and the months of sales entered meanwhile.
    """
    if follows_addresses(store):
        apply_addresses(store, run, run_ts)
        refresh_entered_sales(store, SALES_MART, t.sales_raw, run_ts)
    else:
        sales = sales_monthly(t.sales_raw, run_ts)
        store.replace(SALES_MART, upsert(t.sales_monthly_stored.select(*sales.columns), sales, SALES_KEY), "periode")
        fill_service_mart(store, t.after_sales_raw, t.customers_raw, t.service_yearly_stored, run_ts)


def daily_run(store: TableStore, t: Tables, run_date=DEFAULT_RUN_DATE) -> bool:
    """Ingest the run date's file (exact name only) and refresh the marts.
    Returns False, with no mart touched, when the file is missing or rejected."""
    dictionary = load_region_dictionary(t.region_keywords)
    try:
        ingest_day_lines(store, t.customer_address, dictionary, run_date, fallback=False)
    except (RejectedFile, FileNotFoundError):
        return False
    refresh_marts(store, t.sales_raw, t.after_sales_raw, t.customers_raw,
                  t.sales_monthly_stored, t.service_yearly_stored)
    return True


def daily_ingest_refresh_job(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Address table holding every accepted file before the run date, then
    the run date's daily run; returns the yearly service mart."""
    t = Tables(spark, folder)
    store = TableStore(spark, workspace(spark, "daily"))
    earlier = t.customer_address.where(F.col("file_name") < daily_file_name(run_date))
    ingest_lines(store, earlier, load_region_dictionary(t.region_keywords))
    if not daily_run(store, t, run_date):
        return t.service_yearly_stored.select(*CUSTOMER_SERVICE_YEARLY.schema.fieldNames())
    return store.read(SERVICE_MART).select(*CUSTOMER_SERVICE_YEARLY.schema.fieldNames())
