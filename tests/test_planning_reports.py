"""Restatements, workshop demand and sales forecast."""

import datetime as dt
import re

from pyspark.sql import functions as F

from armada.plans import forecast, month_close, workshops
from armada.sources import RegionDictionary, Tables
from armada.plans.regions import map_regions
from tests.compare import assert_same

SALES = "vin string, customer_id long, model string, invoice_date date, price string, created_at string"


def test_restatements_match_closing_every_month(spark, sf001, duck):
    assert_same(month_close.month_close_restatements_job(spark, sf001), duck, month_close.MONTH_CLOSE_RESTATEMENTS_SQL)


def test_restatement_of_one_vehicle(spark):
    # Sold in January, corrected to another price in February and to another month in March.
    january, february = dt.date(2026, 1, 9), dt.date(2026, 2, 9)
    rows = [("V", 1, "m", january, "5", "2026-01-09 9:00:00"), ("V", 1, "m", january, "6", "2026-02-01 0:00:00"), ("V", 1, "m", february, "7", "2026-03-01 0:00:00"), ("V", 1, "m", february, "x", "2026-04-01 0:00:00")]
    run = lambda n: sorted(tuple(r) for r in month_close.month_close_restatements(spark.createDataFrame(rows[:n] * 2, SALES)).collect())
    assert run(1) == [("2026-01", 1, 5, 1, 5, 0, 0, 0)]
    assert run(2) == [("2026-01", 1, 5, 1, 6, 0, 0, 1)]
    assert run(4) == [("2026-01", 1, 5, 0, 0, 0, 1, 0), ("2026-02", 0, 0, 1, 7, 1, 0, 0)]


def expected_services(tickets, lines):
    versions = {}
    for r in sorted(lines, key=lambda r: r.file_name):
        name = re.fullmatch(r"customer_address_(\d{8})\.csv", r.file_name)
        if name:
            landed = dt.datetime.strptime(name[1], "%Y%m%d").date()
            versions.setdefault(r.customer_id, {}).setdefault(r.id, (landed, r.province, r.city))
    groups = {}
    for ticket in {r.service_ticket: r for r in tickets if r.service_date}.values():
        known = versions.get(ticket.customer_id, {})
        landed = [i for i, v in known.items() if v[0] <= ticket.service_date]
        region = known[max(landed)] if landed else known[min(known)] if known else (None,) * 3
        group = groups.setdefault((ticket.service_date.strftime("%Y-%m"), *region[1:]), [0, set(), 0])
        group[0] += 1
        group[1].add(ticket.vin)
        group[2] += bool(known) and not landed
    return sorted(((*k, n, len(vins), assumed) for k, (n, vins, assumed) in groups.items()), key=str)


def test_services_by_region_match_one_ticket_at_a_time(spark, sf001):
    t, words = Tables(spark, sf001), RegionDictionary({"city_prefix": ("JAKARTA",), "city": ("BARAT", "SELATAN")})
    # Tickets are moved to 2026, when address files arrive, so that old and new versions count.
    tickets = t.after_sales_raw.withColumn("service_date", F.add_months("service_date", 12 * (2026 - F.year("service_date"))))
    got = workshops.services_by_region(tickets, t.customer_address, words)
    want = expected_services(tickets.collect(), map_regions(t.customer_address, words).collect())
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert any(w[5] for w in want) and any(w[5] < w[3] for w in want)


def test_services_of_odd_rows(spark, capsys):
    # Made-up tickets: one is repeated, one has no customer, one no date; customer 1 gets a lower id last.
    on = lambda day: dt.date(2026, 1, day)
    tickets = [("a", "V", 1, on(1)), ("b", "V", 1, on(5)), ("b", "V", 1, on(5)), ("c", "W", 1, on(9)), ("d", None, 2, on(9)), ("e", "V", None, on(9)), ("f", "V", 1, None)]
    lines = [(5, 1, "old", None, 3), (7, 1, "new", "", 5), (6, 1, "late", "p", 8), (4, 1, "last", "p", 9), (8, None, "x", "y", 1)]
    lines = [(*line[:4], None, f"customer_address_202601{line[4]:02}.csv") for line in lines]
    found = workshops.services_by_region(
        spark.createDataFrame(tickets, "service_ticket string, vin string, customer_id long, service_date date"),
        spark.createDataFrame(lines, "id long, customer_id long, city string, province string, address string, file_name string"),
        RegionDictionary(),
    )
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(service_ticket") == 1
    assert sorted(map(tuple, found.collect()), key=str) == [("2026-01", "", "NEW", 2, 2, 0), ("2026-01", "P", "LAST", 1, 1, 1), ("2026-01", None, None, 1, 0, 0)]


def test_forecast_beats_repeating_last_year(spark, sf001):
    sales = Tables(spark, sf001).sales_raw
    found = forecast.forecast_model_sales(sales).collect()
    units = {(r.model, r.month): r.units for r in forecast.monthly_units(sales).collect()}
    error = repeated = 0
    for r in found:
        year, month = map(int, r.periode.split("-"))
        assert r.predicted_units >= 0 and r.actual_units == units.get((r.model, dt.date(year, month, 1)), 0)
        error += (r.predicted_units - r.actual_units) ** 2
        repeated += (units.get((r.model, dt.date(year - 1, month, 1)), 0) - r.actual_units) ** 2
    assert len(found) == 10 * len({m for m, month in units if month.year < 2026}) and error < 0.8 * repeated
    earlier = forecast.forecast_model_sales(sales.where("invoice_date < '2026-01-01'")).collect()
    assert {(r.model, r.periode): round(r.predicted_units, 9) for r in earlier} == {(r.model, r.periode): round(r.predicted_units, 9) for r in found}


def test_forecast_of_steady_sales(spark):
    rows = [(f"{y}-{m}-{i}", 1, " ab" if i else "AB ", dt.date(y, m, 3), None, None) for y in (2024, 2025) for m in range(1, 13) for i in range(2)]
    found = forecast.forecast_model_sales(spark.createDataFrame(rows, SALES)).collect()
    assert [(r.model, round(r.predicted_units, 9), r.actual_units) for r in found] == [("AB", 2.0, 0)] * 10
    assert forecast.forecast_model_sales(spark.createDataFrame([], SALES)).count() == 0
