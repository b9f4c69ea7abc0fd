"""Customer and vehicle reports on small tables, all made up for the tests."""

import datetime as dt

from armada.plans import cleaning, customers, marts
from armada.sinks import TableStore
from armada.sources import RegionDictionary

DAY = dt.date(2024, 1, 1)
SALES = "vin string, customer_id long, model string, invoice_date date, price string, created_at string"
TICKETS = "vin string, customer_id long, service_date date"


def after(days):
    return DAY + dt.timedelta(days)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def master(spark):
    people = [
        (1, "Old", "2000-1-2", "2024-01-01 9:00:00"),
        (1, "New", "31/02/2000", "2024-01-02 9:00:00"),
        (2, "A", "kosong", "never"),
        (2, "B", None, "never"),
    ]
    lines = [(1, 5, "f1", " x\n", "a", "p"), (1, 6, "f2", None, "b ", None), (1, 6, "f3", "later", "c", "q"), (9, 7, "f1", "y", "b", "p")]
    return (
        spark.createDataFrame(people, "id long, name string, dob string, created_at string"),
        spark.createDataFrame(lines, "customer_id long, id long, file_name string, address string, city string, province string"),
    )


def test_customer_master(spark):
    got = customers.customer_master(*master(spark), RegionDictionary())
    assert rows(got) == [(1, "New", dt.date(2000, 1, 2), None, "B", None), (2, "B", None, None, None, None)]


def test_vehicle_contact(spark):
    sales = spark.createDataFrame([("v1 ", 1, "m", DAY, "1", ""), ("V2", 7, "m", DAY, "1", ""), ("v3", 1, "m", None, "1", "")], SALES)
    tickets = spark.createDataFrame([(" V1", 2, DAY), ("v1", 7, after(9)), ("V3", 2, None)], TICKETS)
    got = customers.vehicle_current_contact(sales, tickets, customers.customer_master(*master(spark), RegionDictionary()))
    assert rows(got) == [
        ("V1", 2, DAY, "B", None, None, None),
        ("V2", None, None, None, None, None, None),
        ("V3", 2, None, "B", None, None, None),
    ]


def test_sales_by_region(spark):
    sales = [("v", 1, "m", DAY, "1.000", ""), ("v", 1, "m", DAY, "1.000", ""), ("w", 3, "m", DAY, "5", ""), ("x", 3, "m", None, "5", ""), ("y", 3, "m", DAY, "Rp 5", "")]
    got = customers.sales_by_region(spark.createDataFrame(sales, SALES), master(spark)[1], RegionDictionary())
    assert rows(got) == [("2024", None, "B", 1, 1, 2000), ("2024", None, None, 1, 1, 5)]


def test_service_retention(spark):
    sales = [("a", 1, "m", DAY, "1", ""), ("A ", 1, "m", after(50), "1", ""), ("b", 1, "m", after(1), "1", ""), ("c", 1, "m", None, "1", "")]
    tickets = [("a", 1, after(364)), ("A", 2, after(0)), ("b", 1, after(-3)), ("z", 1, after(729)), ("a", 1, None)]
    got = customers.service_retention(spark.createDataFrame(sales, SALES), spark.createDataFrame(tickets, TICKETS))
    assert rows(got) == [("2024", 0, 2, 1, 0.5), ("2024", 1, 1, 0, 0.0)]
    assert customers.service_retention(spark.createDataFrame(sales, SALES), spark.createDataFrame([], TICKETS)).count() == 0


def test_refresh_changes(spark):
    schema = "periode string, vin string, address string, n int, last_updated string"
    new = [("1", "new", None, 1, "x"), ("1", "same", None, 1, "x"), ("1", "other", None, 1, "x")]
    old = [("1", "same", None, 1, "y"), ("1", "other", "", 1, "x"), ("0", "gone", "", 1, "x")]
    got = marts.refresh_changes(spark.createDataFrame(new, schema), spark.createDataFrame(old, schema), ["periode", "vin"], "t")
    assert rows(got) == [("t", "0", 0, 0, 0, 1), ("t", "1", 1, 1, 1, 0)]


def test_current_sales(spark, tmp_path):
    early, late = "2024-01-01 9:00:00", "2024-01-01 10:00:00"
    sales = [
        ("a", 1, "m", DAY, "1.000", early), ("a", 1, "m", DAY, "900", late), ("a", 1, "m", DAY, "1.000", early),
        ("a", 1, "m", DAY, "TBA", "2025-01-01 9:00:00"), ("b", 1, "m", None, "1", early), ("c", 1, "m" * 101, DAY, "1", early),
    ]
    store = TableStore(spark, str(tmp_path))
    for given in (spark.createDataFrame(sales, SALES), None):
        assert rows(cleaning.current_sales(store, given)) == [("a", 1, "m", DAY, 900, dt.datetime(2024, 1, 1, 10))]
        assert [r.price for r in store.read("sales_raw_history").collect()] == [1000]
        assert sorted(r.price for r in store.read("sales_raw_quarantine").collect()) == ["1", "1", "TBA"]
