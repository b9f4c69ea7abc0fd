"""Mart rows changed batch by batch against a refresh of the whole mart."""

import datetime as dt

from pyspark.sql import functions as F

from armada.plans.address_changes import SERVICE_MART, with_new_addresses
from armada.plans.daily import SALES_MART, refresh_after_batch
from armada.plans.ingest import ingest_lines, stored_addresses
from armada.plans.marts import SALES_KEY, SERVICE_KEY, customer_service_yearly, sales_monthly
from armada.operators import upsert
from armada.sinks import TableStore
from armada.sources import RegionDictionary, Tables

LINES = "id long, customer_id long, address string, city string, province string, created_at string, file_name string"


def test_each_batch_changes_only_its_customers(spark, tmp_path, sf0001):
    t, store = Tables(spark, sf0001), TableStore(spark, str(tmp_path))
    names = [r.file_name for r in t.customer_address.select("file_name").distinct().orderBy("file_name").collect()]
    customer = t.after_sales_raw.join(t.customers_raw, F.col("customer_id") == F.col("id")).groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").take(5)[4][0]
    batches = [
        t.customer_address.where(F.col("file_name") < names[40]),
        t.customer_address.where((F.col("file_name") >= names[40]) & (F.col("file_name") < names[80])),
        spark.createDataFrame([(10**9, customer, "moved", None, None, None, "z1"), (3, customer, "older", None, None, None, "z2")], LINES),
    ]
    columns = ["periode", "vin", "customer_name", "address", "count_service", "priority"]
    for number, lines in enumerate(batches):
        stamp = dt.datetime(2027, 1, 1 + number)
        ingest_lines(store, lines, RegionDictionary(), run=str(number))
        for _ in range(1 + (number == 2)):  # a replayed batch refreshes again
            refresh_after_batch(store, t, str(number), stamp)
        latest = stored_addresses(store)
        full = customer_service_yearly(t.after_sales_raw, t.customers_raw, latest)
        want = upsert(t.service_yearly_stored.select(*full.columns), full, SERVICE_KEY).select(*columns)
        got = store.read(SERVICE_MART)
        assert got.select(*columns).exceptAll(want).isEmpty() and want.exceptAll(got.select(*columns)).isEmpty()
    moved = got.where(F.col("last_updated") == stamp).collect()
    assert moved and {r.address for r in moved} == {"MOVED"}
    sales = sales_monthly(t.sales_raw)
    want = upsert(t.sales_monthly_stored.select(*sales.columns), sales, SALES_KEY).drop("last_updated")
    assert store.read(SALES_MART).select(*want.columns).exceptAll(want).isEmpty() and store.read(SALES_MART).count() == want.count()


def test_new_addresses_take_one_join(spark):
    old, new = dt.datetime(2026, 1, 1), dt.datetime(2027, 1, 1)
    schema = "vin string, address string, last_updated timestamp_ntz, customer_id long"
    mart = spark.createDataFrame([("a", "x", old, 1), ("b", "x", old, 1), ("c", "y", old, 2), ("d", None, old, None), ("e", "z", old, 3)], schema)
    changed = spark.createDataFrame([(1, "moved"), (3, None), (4, "no vehicle")], "customer_id long, address string")
    got = with_new_addresses(mart, changed, new)
    assert sorted((r.vin, r.address, r.last_updated) for r in got.collect()) == [
        ("a", "moved", new), ("b", "moved", new), ("c", "y", old), ("d", None, old), ("e", None, new)
    ]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
