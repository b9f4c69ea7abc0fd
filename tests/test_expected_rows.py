"""Reports on small invented tables whose expected rows are written out."""

import datetime as dt
import json

import pytest

from armada.contracts import AFTER_SALES_RAW, CUSTOMER_ADDRESS, CUSTOMERS_RAW, SALES_RAW
from armada.plans import audits, cleaning, ingest, marts, prediction, regions, seeding
from armada.sinks import TableStore
from armada.sources import BadLandingFile, RegionDictionary, dictionary_lists, load_region_dictionary, read_csv_folder, read_landing_csv, read_region_json

DAY = dt.date(2025, 3, 4)
STAMP = "2025-03-04 9:00:00"
WORDS = RegionDictionary({"city_prefix": ("JAKARTA", "BOGOR"), "city": ("BARAT", "TIMUR"), "province_prefix": ("JAWA",), "province": ("BARAT", "TENGAH")})


def table(spark, contract, rows):
    return spark.createDataFrame(rows, contract.schema)


def rows_of(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=str)


def customers(spark, *rows):
    return table(spark, CUSTOMERS_RAW, rows)


def lines(spark, *rows):
    return table(spark, CUSTOMER_ADDRESS, rows)


def test_check_constraints(spark):
    tables = {
        "customers_raw": customers(spark, (1, "a", None, STAMP), (1, "é" * 255, "x", STAMP), (2, "é" * 256, None, None), (None, None, None, STAMP)),
        "sales_raw": table(spark, SALES_RAW, [("v" * 21, 1, "m" * 100, DAY, "1", STAMP), ("v", None, "m" * 101, None, None, STAMP)]),
        "after_sales_raw": table(spark, AFTER_SALES_RAW, [("t", "v", 1, "m", DAY, "x" * 11, STAMP)] * 3),
        "customer_address": lines(spark, (1, 1, None, None, None, None, "f"), (2, None, "a" * 2000, "c" * 256, "p", "", None)),
    }
    found = {tuple(r)[:3]: r.violations for r in audits.check_constraints(tables).collect()}
    assert {k: n for k, n in found.items() if n} == {
        ("customers_raw", "duplicate_key", "id"): 2, ("customers_raw", "too_long", "name"): 1, ("customers_raw", "not_null", "id"): 1,
        ("customers_raw", "not_null", "name"): 1, ("customers_raw", "not_null", "created_at"): 1,
        ("sales_raw", "too_long", "vin"): 1, ("sales_raw", "too_long", "model"): 1, ("sales_raw", "not_null", "customer_id"): 1,
        ("sales_raw", "not_null", "invoice_date"): 1, ("sales_raw", "not_null", "price"): 1,
        ("after_sales_raw", "duplicate_key", "service_ticket"): 3, ("after_sales_raw", "too_long", "service_type"): 3,
        ("customer_address", "not_null", "customer_id"): 1, ("customer_address", "not_null", "file_name"): 1, ("customer_address", "too_long", "city"): 1,
    }
    assert len(found) == 4 + (3 + 6 + 7 + 3) + (1 + 2 + 4 + 2)


def test_conflicting_keys(spark):
    rows = customers(spark, (1, "a", None, STAMP), (1, "a", None, STAMP), (2, "b", None, STAMP), (2, "b", "x", "2025-03-05 10:00:00"), (2, "c", None, "kemarin"))
    assert rows_of(audits.conflicting_keys(rows, "id", "t")) == [("t", "2", 3, dt.datetime(2025, 3, 4, 9), dt.datetime(2025, 3, 5, 10))]


def test_model_spellings(spark):
    sales = table(spark, SALES_RAW, [("v", 1, m, DAY, "1", STAMP) for m in ("AB", "AB", "ab ", "　aB\t", "A B")])
    assert rows_of(audits.model_spelling_variants({"sales_raw": sales})) == [("sales_raw", "A B", 1, 1, 1), ("sales_raw", "AB", 3, 4, 2)]


def test_invalid_birth_dates(spark):
    dobs = [(1, "31/02/2000"), (2, "31/02/2000"), (2, "31/02/2000"), (3, "kosong "), (4, None), (5, ""), (6, "2000-1-2"), (7, "02-01-2000"), (8, "nullx")]
    found = audits.invalid_birth_dates(customers(spark, *((i, "n", dob, STAMP) for i, dob in dobs)))
    assert rows_of(found) == [("02-01-2000", 1), ("31/02/2000", 2), ("nullx", 1)]


def test_region_dictionary(spark, tmp_path):
    document = {"city": ["B", "A"], "province": [], "city_prefix": ["X.Y"], "province_prefix": ["P"], "abbreviate_map": {"JKT": "JAKARTA"}}
    (tmp_path / "words.json").write_text(json.dumps(document, indent=1))
    entries = read_region_json(spark, str(tmp_path / "words.json"))
    assert rows_of(dictionary_lists(entries)) == [
        ("abbreviate_map", ["JKT"], ["JAKARTA"], 1), ("city", ["B", "A"], [None, None], 2), ("city_prefix", ["X.Y"], [None], 1), ("province_prefix", ["P"], [None], 1),
    ]
    mapped = regions.map_regions(lines(spark, (1, 1, None, "a b x.y", "p b", None, "f"), (2, 1, None, "xzy a", None, None, "f")), load_region_dictionary(entries))
    assert rows_of(mapped, "id", "city", "province") == [(1, "X.Y A", "P B"), (2, "XZY A", None)]


def test_region_reports(spark):
    given = lines(
        spark, (1, 7, None, "Barat jakarta", "Jawa\nBarat", None, "f"), (2, 7, None, "Kota Jakarta Barat", "jawa barat", None, "f"),
        (3, 8, None, "bogor ", " ", None, "f"), (4, 8, None, None, None, None, "f"), (5, 9, None, "timur", "Bali", None, "f"),
    )
    assert rows_of(regions.region_mapping_summary(given, WORDS)) == sorted(
        [("JAKARTA BARAT", "JAWA BARAT", 2, 1, True, True), ("BOGOR", "", 1, 1, False, False), (None, None, 1, 1, False, False), ("TIMUR", "BALI", 1, 1, False, False)], key=str
    )
    assert rows_of(regions.unmapped_region_values(given, WORDS)) == [("city", "BOGOR", 1, True, False), ("city", "TIMUR", 1, False, True), ("province", "BALI", 1, False, False)]


@pytest.mark.parametrize("chunk", [4, 1_000_000])
def test_address_versions(spark, monkeypatch, chunk):
    monkeypatch.setattr(regions, "CHUNK_IDS", chunk)
    name = "customer_address_202603{}.csv".format
    given = lines(
        spark, (5, 1, " jl a ", "x", "p", "2026-01-01 9:00:00", name("04")), (5, 1, "again", "y", "p", None, name("09")), (3, 1, "old", "z", "p", "2027-01-01 9:00:00", name("01")),
        (9, 2, "first", None, None, None, name("02")), (10, 2, None, "c", None, "", name("02")),
    )
    assert rows_of(regions.latest_address_per_customer(given)) == [(1, 5, "JL A", "x", "p", "2026-01-01 9:00:00", 2), (2, 10, None, "c", None, "", 2)]
    march = lambda n: dt.date(2026, 3, n)
    assert rows_of(regions.address_history_intervals(given)) == sorted(
        [(1, 3, "OLD", march(1), march(4), False), (1, 5, "JL A", march(4), None, True), (2, 9, "FIRST", march(2), march(2), False), (2, 10, None, march(2), None, True)], key=str
    )


def test_preview_and_typed_read(spark):
    given = lines(
        spark, (4, 1, "d", None, None, STAMP, "f"), (2, 1, " b\nc ", "timur jakarta", None, "", "f"), (2, 1, " b\nc ", "timur jakarta", None, "", "f"),
        (3, 1, "c", None, None, None, "f"), (9, 1, "z", None, None, STAMP, "f"), (1, 1, "a", None, None, "2026-02-30 10:00:00", "g"), (1, 1, "a", None, None, "n/a", "g"),
    )
    assert rows_of(ingest.preview_addresses(given, WORDS, "f")) == [(2, 1, "B C", "JAKARTA TIMUR", None), (3, 1, "C", None, None), (4, 1, "D", None, None)]
    assert rows_of(ingest.read_landing_typed(given)) == [("f", 5, True, 0), ("g", 2, False, 2)]


def test_typed_csv_read_fails_as_a_whole(spark, tmp_path):
    # Made-up files, one with its columns in another order.
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text('customer_id,ID,address,city,province,created_at\n7,1,"a, b",,"",2026-01-02 3:04:05\n')
    bad.write_text("id,customer_id,address,city,province,created_at\n1,7,,,,\nx1,7,,,,\n")
    assert rows_of(read_landing_csv(spark, str(good))) == [(1, 7, "a, b", None, "", dt.datetime(2026, 1, 2, 3, 4, 5), "good.csv")]
    with pytest.raises(BadLandingFile, match="id"):
        read_landing_csv(spark, str(bad))
    assert {name: df.count() for name, df in read_csv_folder(spark, str(tmp_path)).items()} == {"good": 1, "bad": 2}


def test_sales_by_collated_model(spark):
    models = [("Café", "300.000.000"), ("CAFE", "260000000"), ("cafe ", "1"), ("Café", None), ("CAFE", "1.000")]
    sales = table(spark, SALES_RAW, [("v", 1, m, DAY, p, STAMP) for m, p in models] + [("v", 1, "CAFE", None, "5", STAMP)])
    assert rows_of(marts.sales_monthly_collated(sales), "periode", "class", "model", "total_sales") == [
        ("2025-03", "LOW", "CAFE", 1000), ("2025-03", "LOW", "cafe ", 1), ("2025-03", "MEDIUM", "CAFE", 560_000_000),
    ]


def test_yearly_mart_upsert(spark, tmp_path):
    old, now = dt.datetime(2024, 1, 1), dt.datetime(2026, 1, 1)
    stored = spark.createDataFrame(
        [("2025", "V1", "gone", "x", 9, "MED", old), ("2021", "V1", "kept", None, 1, "LOW", old), ("2025", "v1", "other text", None, 2, "LOW", old)],
        "periode string, vin string, customer_name string, address string, count_service int, priority string, last_updated timestamp_ntz",
    )
    tickets = table(spark, AFTER_SALES_RAW, [(f"t{i}", "V1", c, "m", DAY, "PM", STAMP) for i, c in enumerate([1, 1, 1, 2, 2, 2, 99, 99, 99, 99])])
    people = customers(spark, (1, "one", None, STAMP), (2, "two", None, "2025-03-04 9:00:00"), (2, "two now", None, "2025-03-04 10:00:00"))
    addresses = lines(spark, (1, 2, "old", None, None, None, "f"), (2, 2, " new\nroad ", None, None, None, "f"))
    new = marts.customer_service_yearly(tickets, people, addresses, now)
    merged = marts.refresh_mart(TableStore(spark, str(tmp_path)), "m", new, marts.SERVICE_KEY, stored=stored)
    assert rows_of(merged) == sorted(
        [("2025", "V1", "two now", "NEW ROAD", 3, "LOW", now), ("2021", "V1", "kept", None, 1, "LOW", old), ("2025", "v1", "other text", None, 2, "LOW", old)], key=str
    )


def test_clean_customers(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert cleaning.clean_customers(store, customers(spark)) is None and not store.exists("customers_raw")
    dobs = ["2000-1-2", " 2000/01/02 ", "3/2/2000", "None", "31/02/2000", "1900-01-01", "3/2/2000"]
    cleaned = cleaning.clean_customers(store, customers(spark, *((1, " n ", dob, "kemarin") for dob in dobs)))
    day = dt.date(2000, 1, 2)
    assert rows_of(cleaned, "dob") == sorted([(day,), (day,), (dt.date(2000, 2, 3),), (dt.date(2000, 2, 3),), (None,), (None,), (dt.date(1900, 1, 1),)], key=str)
    assert cleaned.select("id", "name", "created_at").distinct().collect() == [(1, " n ", "kemarin")]


def test_seed_quarantine(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    delivered = {
        "customers_raw": customers(spark, (1, "a", "junk", STAMP), (1, "a", "junk", STAMP), (2, "b", None, STAMP), (2, "c", None, STAMP), (3, None, None, STAMP)),
        "sales_raw": table(spark, SALES_RAW, [("v1", 1, "m", DAY, "1.000", STAMP), ("v2", 1, "m", DAY, "TBA", STAMP), ("v3", 1, "m", DAY, "1", "kemarin"), ("v" * 21, 1, "m", DAY, "1", STAMP)]),
        "after_sales_raw": table(spark, AFTER_SALES_RAW, []),
    }
    counts = seeding.seed_tables_quarantine(store, delivered)
    assert rows_of(counts) == [("after_sales_raw", 0, 0, 0, 0), ("customers_raw", 5, 1, 3, 1), ("sales_raw", 4, 0, 3, 1)]
    assert rows_of(store.read("customers_raw"), "id", "dob") == [(1, None)] and rows_of(store.read("sales_raw"), "vin", "price") == [("v1", 1000)]
    assert rows_of(store.read("sales_raw_quarantine"), "vin", "rule") == sorted([("v2", "not_null"), ("v3", "not_null"), ("v" * 21, "too_long")], key=str)


def test_priority_prediction_learns_a_pattern(spark):
    # Made-up vehicles: those serviced 12 times in a year come once in the next, and the other way round.
    visits = {v: [(y, 12 if (y + v) % 2 else 1) for y in range(2018, 2027)] for v in range(30)}
    tickets = [(f"{v}-{y}-{i}", f"V{v}", 1, "m", dt.date(y, 5, 1), "PM", STAMP) for v, years in visits.items() for y, n in years for i in range(n)]
    found = prediction.predict_priority(table(spark, AFTER_SALES_RAW, tickets)).collect()
    assert len(found) == 30 and all(r.predicted == r.actual == ("HIGH" if int(r.vin[1:]) % 2 else "LOW") for r in found)
    # Later tickets never change a prediction.
    before = prediction.predict_priority(table(spark, AFTER_SALES_RAW, [t for t in tickets if t[4].year < 2026])).collect()
    assert {(r.vin, r.predicted) for r in before} == {(r.vin, r.predicted) for r in found}
