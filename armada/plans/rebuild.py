"""Rebuild of the whole warehouse from the delivered files.

Rows that break a contract go to a quarantine; of the others each key is kept
once.  The address table is filled from the landing files, and both marts are
computed from what was just written.  All tables are published together, so
readers see either the old warehouse or the new one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from armada.contracts import AFTER_SALES, CUSTOMER_SERVICE_YEARLY, CUSTOMERS, SALES, SALES_MONTHLY
from armada.operators import latest_per_key
from armada.plans.daily import stored_latest_addresses
from armada.plans.ingest import ADDRESS, QUARANTINE, judged_lines
from armada.plans.marts import customer_service_yearly, sales_monthly
from armada.plans.seeding import BY_NAME, bind_by_name, row_failures, typed
from armada.session import run_timestamp, workspace
from armada.sinks import TableStore
from armada.sources import RegionDictionary, Tables, load_region_dictionary

log = logging.getLogger(__name__)

# Which of several valid rows with one key is published: the greatest by these.
PREFERENCE = {
    CUSTOMERS.name: ("created_at", "name", "dob"),
    SALES.name: ("created_at", "price", "invoice_date", "customer_id", "model"),
    AFTER_SALES.name: ("created_at", "service_date", "vin", "customer_id", "model", "service_type"),
}


def rebuild_warehouse(
    store: TableStore, delivered: dict[str, DataFrame], landing_lines: DataFrame, dictionary: RegionDictionary
) -> DataFrame:
    """Publish raw tables, address table, quarantines and marts in one commit.

    Returns the yearly service mart.  A failure leaves the store as it was.
    """
    _, accepted, rejected = judged_lines(store, landing_lines, dictionary)
    run_ts = run_timestamp()
    tables = {}
    with store.release() as release:
        for name, contract in BY_NAME.items():
            raw = bind_by_name(delivered[name], contract)
            rows_read = Observation()
            counted = raw.observe(rows_read, F.count(F.lit(1)).alias("rows"))
            release.replace(f"{name}_quarantine", counted.withColumn("rule", row_failures(contract)).where("rule is not null"))
            log.info("%s: %d rows read", name, rows_read.get.get("rows", 0))
            order = [F.col(c).desc_nulls_last() for c in PREFERENCE[name]]
            tables[name] = release.replace(name, latest_per_key(typed(raw.where(row_failures(contract).isNull()), contract), list(contract.key), order))
        addresses = release.replace(ADDRESS, accepted)
        release.replace(QUARANTINE, rejected)
        release.replace(SALES_MONTHLY.name, sales_monthly(tables[SALES.name], run_ts))
        latest = stored_latest_addresses(addresses)
        yearly = customer_service_yearly(tables[AFTER_SALES.name], tables[CUSTOMERS.name], latest, run_ts, addresses_are_latest=True)
        release.replace(CUSTOMER_SERVICE_YEARLY.name, yearly)
    return store.read(CUSTOMER_SERVICE_YEARLY.name)


def rebuild_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    store = TableStore(spark, workspace(spark, "warehouse"))
    delivered = {name: getattr(t, name) for name in BY_NAME}
    return rebuild_warehouse(store, delivered, t.customer_address, load_region_dictionary(t.region_keywords))
