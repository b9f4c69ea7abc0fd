import datetime as dt

from armada.plans import marts
from tests.compare import assert_same


def test_sales_monthly_matches_sql(spark, sf001, duck):
    df = marts.sales_monthly_job(spark, sf001)
    assert_same(df, duck, marts.SALES_MONTHLY_SQL)
    stamps = df.select("last_updated").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0].microsecond == 0


def test_price_class_per_sale_matches_sql(spark, sf001, duck):
    assert_same(marts.price_class_per_sale_job(spark, sf001), duck, marts.PRICE_CLASS_PER_SALE_SQL)


def test_mart_reconciliation_matches_sql(spark, sf001, duck):
    assert_same(marts.mart_reconciliation_job(spark, sf001), duck, marts.MART_RECONCILIATION_SQL)


def test_service_counts_matches_sql(spark, sf001, duck):
    assert_same(marts.service_counts_job(spark, sf001), duck, marts.SERVICE_COUNTS_SQL)


def test_customer_service_yearly_matches_sql(spark, sf001, duck):
    assert_same(marts.customer_service_yearly_job(spark, sf001), duck, marts.CUSTOMER_SERVICE_YEARLY_SQL)


def test_service_year_collisions_matches_sql(spark, sf001, duck):
    assert_same(marts.service_year_collisions_job(spark, sf001), duck, marts.SERVICE_YEAR_COLLISIONS_SQL)


def test_priority_distribution_matches_sql(spark, sf001, duck):
    assert_same(marts.priority_distribution_job(spark, sf001), duck, marts.PRIORITY_DISTRIBUTION_SQL)


def test_price_class_bounds(spark):
    df = spark.createDataFrame(
        [("a", "250.000.000"), ("b", "250000001"), ("c", " 400.000.000 "), ("d", "400000001"), ("e", None), ("f", "Rp 1")],
        "vin string, price string",
    )
    got = {r.vin: (r.price, r["class"]) for r in marts.price_class_per_sale(df).collect()}
    assert got == {
        "a": (250000000, "LOW"),
        "b": (250000001, "MEDIUM"),
        "c": (400000000, "MEDIUM"),
        "d": (400000001, "HIGH"),
        "e": (None, None),
        "f": (None, None),
    }


def test_class_is_set_per_sale_before_summing(spark):
    rows = [("V1", 1, "VELOS", dt.date(2025, 8, 1), "390.000.000", "2025-08-01 9:00:00"),
            ("V2", 2, "VELOS", dt.date(2025, 8, 9), "390.000.000", "2025-08-09 10:00:00")]
    df = spark.createDataFrame(rows, "vin string, customer_id long, model string, invoice_date date, price string, created_at string")
    out = marts.sales_monthly(df).collect()
    assert [(r.periode, r["class"], r.model, r.total_sales) for r in out] == [("2025-08", "MEDIUM", "VELOS", 780000000)]


def test_sales_monthly_incremental_matches_sql(spark, sf001, duck):
    df = marts.sales_monthly_incremental_job(spark, sf001)
    assert_same(df, duck, marts.SALES_MONTHLY_INCREMENTAL_SQL, ["periode", "class", "model", "total_sales"])


def test_sales_monthly_upsert_matches_sql(spark, sf001, duck):
    df = marts.sales_monthly_upsert_job(spark, sf001)
    assert_same(df, duck, marts.SALES_MONTHLY_UPSERT_SQL, ["periode", "class", "model", "total_sales"])
    stored = {(r.periode, r["class"], r.model): r.last_updated for r in
              spark.read.parquet(f"{sf001}/sales_monthly_stored.parquet").collect()}
    fresh = {(r.periode, r["class"], r.model) for r in marts.sales_monthly_job(spark, sf001).collect()}
    for r in df.collect():
        key = (r.periode, r["class"], r.model)
        if key not in fresh:
            assert r.last_updated == stored[key]
