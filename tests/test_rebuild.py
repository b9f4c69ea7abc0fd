"""Warehouse rebuild and the catch-up of daily runs, on small invented tables."""

import datetime as dt

import pytest

from armada.contracts import AFTER_SALES_RAW, CUSTOMER_ADDRESS, CUSTOMERS_RAW, SALES_RAW
from armada.plans import catch_up, rebuild
from armada.plans.ingest import stored_addresses
from armada.sinks import TableStore
from armada.sources import RegionDictionary

T1, T2 = "2026-01-01 9:00:00", "2026-01-02 10:00:00"
DAY = dt.date(2026, 2, 3)


def delivered(spark):
    customers = [(1, "Old", None, T1), (1, "New", "1990-01-01", T2), (2, "Ann", None, T1), (2, "Bob", None, T1), (3, "x" * 256, None, T1), (4, "Cid", None, "later")]
    sales = [("V1", 1, "M", DAY, "100.000.000", T1), ("V1", 1, "M", DAY, "300.000.000", T2), ("V2", 1, "M", DAY, "TBA", T2), ("V3", 2, "M", None, "5", T1)]
    ticket = lambda number, vin, customer, kind="PM": (f"T{number}", vin, customer, "M", DAY, kind, T1)
    tickets = [ticket(1, "V1", 1), ticket(1, "V1", 1), ticket(2, "V1", 2), ticket(3, "V1", 2), ticket(4, "V2", 3), ticket(5, "V3", 1, None), ticket(6, "V4", 1)]
    rows = [(CUSTOMERS_RAW, customers), (SALES_RAW, sales), (AFTER_SALES_RAW, tickets)]
    return {contract.name: spark.createDataFrame(data, contract.schema) for contract, data in rows}


def landing(spark):
    lines = [(1, 1, " jl a ", None, None, T1, "a.csv"), (2, 1, "jl b", None, None, "kemarin", "b.csv"), (3, 9, "c", None, None, None, "c.csv")]
    return spark.createDataFrame(lines, CUSTOMER_ADDRESS.schema)


def test_rebuild_publishes_each_key_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    mart = rebuild.rebuild_warehouse(store, delivered(spark), landing(spark), RegionDictionary())
    got = sorted((r.periode, r.vin, r.customer_name, r.address, r.count_service, r.priority) for r in mart.collect())
    assert got == [("2026", "V1", "Bob", None, 2, "LOW"), ("2026", "V4", "New", "JL A", 1, "LOW")]
    assert [(r.periode, r["class"], r.total_sales) for r in store.read("sales_monthly").collect()] == [("2026-02", "MEDIUM", 300_000_000)]
    rules = {name: sorted(r.rule for r in store.read(f"{name}_quarantine").collect()) for name in delivered(spark)}
    assert rules == {"customers_raw": ["not_null", "too_long"], "sales_raw": ["not_null", "not_null"], "after_sales_raw": ["not_null"]}
    assert sorted(r.id for r in stored_addresses(store).collect()) == [1, 3]


def test_rebuild_copies_no_raw_table_aside(spark, tmp_path, caplog):
    with caplog.at_level("INFO", rebuild.__name__):
        rebuild.rebuild_warehouse(TableStore(spark, str(tmp_path)), delivered(spark), landing(spark), RegionDictionary())
    assert {p.name.rpartition("-")[0] for p in (tmp_path / "_staging").iterdir()} == {"landing-lines", "file-decisions", "file-reasons"}
    assert [r.getMessage() for r in caplog.records if r.name == rebuild.__name__] == [
        "customers_raw: 6 rows read", "sales_raw: 4 rows read", "after_sales_raw: 7 rows read"
    ]


def test_rebuild_from_empty_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    nothing = {name: spark.createDataFrame([], rows.schema) for name, rows in delivered(spark).items()}
    assert rebuild.rebuild_warehouse(store, nothing, landing(spark).limit(0), RegionDictionary()).isEmpty()
    assert all(store.read(f"{name}_quarantine").isEmpty() for name in nothing)


def test_rebuild_names_the_first_broken_rule(spark, tmp_path):
    # Made-up rows: an unreadable or missing value is a missing one, even in a row with a text that is too long.
    store, rows = TableStore(spark, str(tmp_path)), delivered(spark)
    sales = [("V1", 1, "M", DAY, "1,5", T1), ("V2", 1, "M" * 101, DAY, "5", "soon"), ("V" * 21, 1, "M", DAY, "5", T1), ("V4", 1, "M", DAY, None, None), (None, 1, "M", DAY, "5", T1)]
    rows["sales_raw"] = spark.createDataFrame(sales, SALES_RAW.schema)
    rebuild.rebuild_warehouse(store, rows, landing(spark), RegionDictionary())
    got = {(r.vin, r.rule) for r in store.read("sales_raw_quarantine").collect()}
    assert got == {("V1", "not_null"), ("V2", "not_null"), ("V" * 21, "too_long"), ("V4", "not_null"), (None, "not_null")}


def test_failed_rebuild_publishes_nothing(spark, tmp_path, monkeypatch):
    def fails(*args, **kwargs):
        raise OSError("disk full")

    monkeypatch.setattr(rebuild, "customer_service_yearly", fails)
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(OSError):
        rebuild.rebuild_warehouse(store, delivered(spark), landing(spark), RegionDictionary())
    assert not any(store.exists(name) for name in ("customers_raw", "sales_raw", "after_sales_raw", "customer_address", "sales_monthly"))


def write_files(folder, files):
    folder.mkdir()
    for name, rows in files.items():
        lines = [f"{number},7,jl x,,,{created}" for number, created in rows]
        (folder / name).write_text("\n".join(["id,customer_id,address,city,province,created_at", *lines]) + "\n")


def test_missed_days_are_run_in_order(spark, tmp_path):
    # Made-up landing files: day 3 resends an id of day 1, "extra" repeats one of
    # day 6, days 2, 4, 5 and 7 have no file of their own.
    day = lambda n: f"customer_address_2026010{n}.csv"
    files = {day(1): [(1, T1), (2, T1)], day(3): [(2, T1)], day(6): [(5, ""), (6, T1)], "a_first.csv": [(9, T1)], "extra.csv": [(6, T1)], "note.txt": [(7, T1)]}
    write_files(tmp_path / "landing", files)
    store = TableStore(spark, str(tmp_path / "tables"))
    run = lambda first, last: [
        (r.run_date.day, r.file_name, r.outcome, r.rows_written)
        for r in catch_up.run_days(spark, str(tmp_path / "landing"), str(tmp_path / "archive"), store, RegionDictionary(), dt.date(2026, 1, first), dt.date(2026, 1, last)).collect()
    ]
    assert run(1, 7) == [
        (1, day(1), "loaded", 2), (2, "a_first.csv", "loaded", 1), (3, day(3), "rejected", 0), (4, day(3), "rejected", 0),
        (5, day(3), "rejected", 0), (6, day(6), "loaded", 2), (7, day(3), "rejected", 0),
    ]
    assert sorted(r.id for r in stored_addresses(store).collect()) == [1, 2, 5, 6, 9]
    assert sorted(p.name for p in (tmp_path / "archive").glob("*.csv")) == ["a_first.csv", day(1), day(6)]
    assert sorted(p.name for p in (tmp_path / "landing").glob("*.csv")) == [day(3), "extra.csv"]
    (tmp_path / "landing" / day(3)).rename(tmp_path / "kept.csv")
    assert run(8, 8) == [(8, "extra.csv", "rejected", 0)]


def test_days_without_files(spark, tmp_path):
    runs = catch_up.run_days(spark, str(tmp_path / "none"), str(tmp_path / "archive"), TableStore(spark, str(tmp_path)), RegionDictionary(), DAY, DAY)
    assert [tuple(r) for r in runs.collect()] == [(DAY, None, "no_file", 0)]
