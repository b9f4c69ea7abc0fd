"""Streams over files of any age, stored as one file or as a folder."""

import os

from armada.plans.ingest import stored_addresses
from armada.sinks import TableStore
from armada.sources import RegionDictionary
from armada.streaming.landing import run_landing_stream
from armada.streaming.marts import run_service_counts_stream

HEADER = "id,customer_id,address,city,province,created_at\n"
TICKET = "SELECT 'T{0}' service_ticket, 'V1' vin, 1L customer_id, 'm' model, date'2026-01-02' service_date, 'PM' service_type, '' created_at"


def test_late_files_of_a_table_folder_count(spark, tmp_path):
    table, store = tmp_path / "after_sales_raw.parquet", TableStore(spark, str(tmp_path / "store"))
    known = set()
    for number, seconds in ((1, 1_700_000_000), (2, 1_600_000_000)):
        spark.sql(TICKET.format(number)).write.mode("append").parquet(str(table))
        for path in set(table.glob("*.parquet")) - known:
            os.utime(path, (seconds, seconds))
        known = set(table.glob("*.parquet"))
        run_service_counts_stream(spark, str(tmp_path), store, str(tmp_path / "checkpoint")).awaitTermination()
    assert [r.count_service for r in store.read("service_counts").collect()] == [2]


def test_landing_files_late_and_delivered_again(spark, tmp_path):
    landing, store, appended = tmp_path / "landing", TableStore(spark, str(tmp_path / "store")), []
    landing.mkdir()
    for name, text, seconds in (
        ("customer_address_20260105.csv", "1,1,a,,,\n", 1_700_000_000),
        ("customer_address_20260101.csv", "2,1,b,,,\n", 1_600_000_000),
        ("customer_address_20260106.csv", "1,1,again,,,\n", 1_700_000_100),
    ):
        (landing / name).write_text(HEADER + text)
        os.utime(landing / name, (seconds, seconds))
        run_landing_stream(
            spark, str(landing), store, RegionDictionary(), str(tmp_path / "checkpoint"), archive=str(tmp_path / "archive"), after_append=appended.append
        ).awaitTermination()
    assert sorted((r.id, r.address) for r in stored_addresses(store).collect()) == [(1, "A"), (2, "B")]
    assert len(appended) == 2
