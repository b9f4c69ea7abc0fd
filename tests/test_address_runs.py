"""Scheduled runs and withdrawn files against loading files one by one."""

import datetime as dt

from pyspark.sql import functions as F

from armada.plans import address_changes, catch_up, ingest
from armada.plans.marts import SERVICE_KEY, customer_service_yearly
from armada.operators import upsert
from armada.sinks import TableStore
from armada.sources import FileNotDelivered, RegionDictionary, Tables, daily_file_name
from tests.test_ingest import sequential_accept


def current_rows(rows, accepted):
    latest = {}
    for r in rows:
        if accepted[r["file_name"]] and r["id"] > latest.get(r["customer_id"], (-1,))[0]:
            latest[r["customer_id"]] = (r["id"], r["cleaned"])
    return latest


def test_withdrawn_files_never_arrived(spark, tmp_path, sf001):
    t, store = Tables(spark, sf001), TableStore(spark, str(tmp_path))
    cleaned = t.customer_address.withColumn("cleaned", ingest.clean_text(F.col("address")))
    rows = [r.asDict() for r in cleaned.collect()]
    names = [daily_file_name(dt.date(2026, 8, 30) + dt.timedelta(n)) for n in range(9)]
    before = current_rows(rows, sequential_accept(rows))
    left = [r for r in rows if r["file_name"] not in names]
    accepted = sequential_accept(left)
    after = current_rows(left, accepted)
    want = {(c, *before.get(c, (None, None)), *after.get(c, (None, None))) for c in before.keys() | after.keys() if before.get(c) != after.get(c)}

    ingest.ingest_lines(store, t.customer_address, RegionDictionary())
    address_changes.fill_service_mart(store, t.after_sales_raw, t.customers_raw, t.service_yearly_stored)
    changes = address_changes.withdraw_files(store, t.customer_address, RegionDictionary(), names)
    assert want and {tuple(r) for r in changes.collect()} == want
    assert {r.file_name for r in ingest.stored_addresses(store).select("file_name").distinct().collect()} == {n for n, ok in accepted.items() if ok}
    full = customer_service_yearly(t.after_sales_raw, t.customers_raw, ingest.stored_addresses(store))
    mart = upsert(t.service_yearly_stored.select(*full.columns), full, SERVICE_KEY).drop("last_updated")
    assert store.read(address_changes.SERVICE_MART).select(*mart.columns).exceptAll(mart).isEmpty()
    assert address_changes.withdraw_files(store, t.customer_address, RegionDictionary(), names).isEmpty()


def test_scheduled_runs(spark, tmp_path):
    # Made-up files: the second comes too late, the third has none, the fourth repeats ids of the first two.
    landing, store = tmp_path / "landing", TableStore(spark, str(tmp_path / "store"))
    landing.mkdir()
    day = lambda n: dt.date(2026, 1, n)
    for n, ids in {1: [1, 2], 2: [3], 4: [2, 9], 5: [3, 4, 5]}.items():
        (landing / daily_file_name(day(n))).write_text("id,customer_id,address,city,province,created_at\n" + "".join(f"{i},7,a,,,\n" for i in ids))

    def wait(run_date):
        if run_date in (day(2), day(3)):
            raise FileNotDelivered(daily_file_name(run_date))
        return dt.timedelta(minutes=run_date.day)

    runs = catch_up.run_scheduled_days(spark, str(landing), str(tmp_path / "archive"), store, RegionDictionary(), day(1), day(5), wait)
    assert [tuple(r) for r in runs.orderBy("run_date").collect()] == [
        (day(1), "loaded", 1, 2, 2), (day(2), "timed_out", 360, 0, 2), (day(3), "timed_out", 360, 0, 2), (day(4), "rejected", 4, 0, 2), (day(5), "loaded", 5, 3, 5),
    ]
    assert sorted(p.name for p in (tmp_path / "archive").glob("*.csv")) == [daily_file_name(day(n)) for n in (1, 5)]
    assert sorted(p.name for p in landing.glob("*.csv")) == [daily_file_name(day(n)) for n in (2, 4)]
