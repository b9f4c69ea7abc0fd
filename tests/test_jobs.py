"""Store-backed jobs: upserts, staged rewrites, seeding, streams."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from armada.contracts import SALES_MONTHLY
from armada.plans import cleaning, marts, seeding
from armada.sinks import TableStore
from armada.streaming import marts as stream_marts

SALES = "vin string, customer_id bigint, model string, invoice_date date, price string, created_at string"


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALES)


def test_upsert_replaces_inserts_and_keeps(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "marts"))
    old = dt.datetime(2026, 1, 1)
    stored = spark.createDataFrame(
        [("2025-01", "LOW", "A", 1, old), ("2021-01", "LOW", "GONE", 7, old)],
        "periode string, class string, model string, total_sales bigint, last_updated timestamp_ntz",
    )
    sales = _sales(spark, [("V1", 1, "A", dt.date(2025, 1, 3), "100", "2025-01-03 9:00:00"),
                           ("V2", 1, "B", dt.date(2025, 1, 4), "200", "2025-01-04 9:00:00")])
    t1 = dt.datetime(2026, 5, 1, 8, 0, 0)
    out = {r.model: (r.total_sales, r.last_updated) for r in
           marts.refresh_mart(store, "m", marts.sales_monthly(sales, t1), marts.SALES_KEY, stored=stored).collect()}
    assert out == {"A": (100, t1), "B": (200, t1), "GONE": (7, old)}
    again = {r.model: r.total_sales for r in
             marts.refresh_mart(store, "m", marts.sales_monthly(sales, t1), marts.SALES_KEY).collect()}
    assert again == {"A": 100, "B": 200, "GONE": 7}
    assert len(store.versions("m")) == 2


def test_repeated_new_keys_reject_the_merge(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "marts"))
    rows = spark.createDataFrame([("2025", "V", 1), ("2025", "V", 2)], "periode string, vin string, n int")
    with pytest.raises(ValueError):
        marts.refresh_mart(store, "y", rows, ["periode", "vin"])
    assert not store.exists("y")


def test_clean_sales_fails_without_change_then_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    bad = _sales(spark, [("V1", 1, "A", None, "1.000", "x"), ("V2", 1, "A", None, "Rp 5", "x")])
    store.replace("sales_raw", bad)
    with pytest.raises(cleaning.UnparseablePrices):
        cleaning.clean_sales(store)
    assert sorted(r.price for r in store.read("sales_raw").collect()) == ["1.000", "Rp 5"]
    good = _sales(spark, [("V1", 1, "A", None, "1.000", "x"), ("V3", 1, "A", None, None, "x")])
    first = cleaning.clean_sales(store, good).orderBy("vin").collect()
    second = cleaning.clean_sales(store, store.read("sales_raw").withColumn("price", F.col("price").cast("string")))
    assert [r.price for r in first] == [1000, None]
    assert [r.price for r in second.orderBy("vin").collect()] == [1000, None]


def test_clean_sales_quarantine(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    sales = _sales(spark, [("V1", 1, "A", None, "1.000", "x"), ("V2", 1, "A", None, "TBA", "x")])
    out = cleaning.clean_sales_quarantine(store, sales).collect()
    assert [(r.vin, r.price) for r in out] == [("V1", 1000)]
    assert [r.price for r in store.read("sales_raw_quarantine").collect()] == ["TBA"]


def test_empty_table_is_left_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    assert cleaning.clean_sales(store, _sales(spark, [])) is None
    assert not store.exists("sales_raw")


def test_seed_rows_are_judged_with_one_shuffle(spark, capsys):
    # Made-up rows: one comes three times, one vehicle has two prices, two rows have no vehicle.
    row = lambda vin, price: (vin, 1, "A", dt.date(2025, 1, 3), price, "2025-01-03 9:00:00")
    sales = [row("V1", "100"), row("V2", "5"), row("V1", "100"), row("V2", "6"), row("V1", "100"), row(None, None), row(None, None), row(None, "7"), row("V3", None)]
    judged = seeding.judged_rows(_sales(spark, sales), seeding.BY_NAME["sales_raw"])
    judged.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    assert sorted(((r.vin, r.price, r["_copies"], r["_key_rows"], r.rule) for r in judged.collect()), key=str) == sorted([
        ("V1", "100", 3, 1, None), ("V2", "5", 1, 2, "duplicate_key"), ("V2", "6", 1, 2, "duplicate_key"),
        (None, None, 2, 2, "duplicate_key"), (None, "7", 1, 2, "duplicate_key"), ("V3", None, 1, 1, "not_null"),
    ], key=str)
    assert seeding.judged_rows(_sales(spark, []), seeding.BY_NAME["sales_raw"]).isEmpty()


def test_seed_publishes_all_or_nothing(spark, tmp_path, sf0001):
    store = TableStore(spark, str(tmp_path / "seed"))
    customers = spark.createDataFrame([(1, "Ani", "1990-01-02", "2025-01-01 9:00:00")], "ID long, Name string, DOB string, created_at string")
    sales = _sales(spark, [("V1", 1, "A", dt.date(2025, 1, 1), "1.000", "2025-01-01 9:00:00")])
    tickets = spark.createDataFrame([("T1-AB1", "V1", 1, "A", dt.date(2025, 2, 1), "PM", "2025-02-01 10:00:00")],
                                    "service_ticket string, vin string, customer_id long, model string, service_date date, service_type string, created_at string")
    ok = seeding.seed_tables(store, {"customers_raw": customers, "sales_raw": sales, "after_sales_raw": tickets})
    assert ok.count() == 0 and store.exists("customers_raw") and store.exists("after_sales_raw")
    assert store.read("sales_raw").first().price == 1000
    store2 = TableStore(spark, str(tmp_path / "seed2"))
    broken = sales.unionByName(sales)
    with pytest.raises(seeding.SeedRejected) as err:
        seeding.seed_tables(store2, {"customers_raw": customers, "sales_raw": broken, "after_sales_raw": tickets})
    assert {(r.table_name, r.rule) for r in err.value.violations.collect()} == {("sales_raw", "duplicate_key")}
    assert not any(store2.exists(n) for n in ("customers_raw", "sales_raw", "after_sales_raw"))


def test_stream_marts_equal_batch_in_any_batch_size(spark, tmp_path, sf0001):
    # Split the sales table into several files so the stream sees several batches.
    src = tmp_path / "src"
    sales = spark.read.parquet(f"{sf0001}/sales_raw.parquet")
    parts = sales.randomSplit([1.0] * 4, seed=5)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(src / f"sales_raw_{i}.parquet"))
    flat = tmp_path / "flat" / "sales_raw.parquet"
    flat.mkdir(parents=True)
    for i in range(4):
        d = src / f"sales_raw_{i}.parquet"
        f = next(p for p in os.listdir(d) if p.endswith(".parquet"))
        os.link(d / f, flat / f"sales_raw_{i}.parquet")
    store = TableStore(spark, str(tmp_path / "store"))
    q = stream_marts.run_sales_monthly_stream(spark, str(flat.parent), store, str(tmp_path / "ck"), max_files_per_trigger=1)
    q.awaitTermination()
    got = {(r.periode, r["class"], r.model): r.total_sales for r in store.read(SALES_MONTHLY.name).collect()}
    want = {(r.periode, r["class"], r.model): r.total_sales for r in marts.sales_monthly(sales).collect()}
    assert got == want
    # A restart with no new file changes nothing.
    stream_marts.run_sales_monthly_stream(spark, str(flat.parent), store, str(tmp_path / "ck")).awaitTermination()
    again = {(r.periode, r["class"], r.model): r.total_sales for r in store.read(SALES_MONTHLY.name).collect()}
    assert again == want


def test_service_count_stream_equals_batch(spark, tmp_path, sf0001):
    store = TableStore(spark, str(tmp_path / "store"))
    stream_marts.run_service_counts_stream(spark, sf0001, store, str(tmp_path / "ck")).awaitTermination()
    got = {(r.periode, r.vin, r.customer_id): (r.count_service, r.priority) for r in store.read("service_counts").collect()}
    want = {(r.periode, r.vin, r.customer_id): (r.count_service, r.priority)
            for r in marts.service_counts_job(spark, sf0001).collect()}
    assert got == want
