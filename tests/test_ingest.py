"""File acceptance and ingest, against a sequential brute-force reference."""

import re

import duckdb
import pytest

from armada.operators.acceptance import decide_files
from armada.plans import ingest
from armada.sinks import TableStore
from armada.sources import RegionDictionary

DATETIME = re.compile(r"(?!0000)\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}\Z")
SCHEMA = "id bigint, customer_id bigint, address string, city string, province string, created_at string, file_name string"


def _valid_time(text):
    if text is None or text == "":
        return True
    if not DATETIME.match(text):
        return False
    import datetime as dt

    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def sequential_accept(rows):
    """Load files one at a time in name order (the behaviour to match)."""
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    stored, accepted = set(), {}
    for name in sorted(files):
        lines = files[name]
        ids = [r["id"] for r in lines if r["id"] is not None]
        ok = (
            all(r["id"] is not None and r["customer_id"] is not None for r in lines)
            and len(ids) == len(set(ids))
            and not (set(ids) & stored)
            and all(_valid_time(r["created_at"]) for r in lines)
        )
        accepted[name] = ok
        if ok:
            stored |= set(ids)
    return accepted


def _rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def _decide(df):
    return {r.file_name: r.accepted for r in decide_files(df).files.collect()}


def test_chain_of_replayed_files(spark):
    # Made-up landing lines: f1 is broken, so f2 stores id 2, which blocks f3,
    # which then cannot block f4's id 3.
    t = "2026-01-01 9:00:00"
    data = [
        (1, 10, "a", None, None, "kemarin", "f1.csv"),
        (2, 10, "a", None, None, t, "f1.csv"),
        (2, 10, "a", None, None, t, "f2.csv"),
        (2, 10, "a", None, None, t, "f3.csv"),
        (3, 11, "b", None, None, t, "f3.csv"),
        (3, 11, "b", None, None, t, "f4.csv"),
        (4, 12, "c", None, None, t, "f5.csv"),
        (4, 12, "c", None, None, t, "f5.csv"),
        (5, None, "d", None, None, "", "f6.csv"),
    ]
    df = _rows(spark, data)
    got = _decide(df)
    want = sequential_accept([r.asDict() for r in df.collect()])
    assert got == want == {"f1.csv": False, "f2.csv": True, "f3.csv": False, "f4.csv": True, "f5.csv": False,
                           "f6.csv": False}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_backfill_matches_sequential_load(spark, scale, sf001):
    folder = sf001.replace("sf0.01", scale)
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/customer_address.parquet')").fetchall()
    cols = ["id", "customer_id", "address", "city", "province", "created_at", "file_name"]
    want = sequential_accept([dict(zip(cols, r)) for r in rows])
    got = _decide(spark.read.parquet(f"{folder}/customer_address.parquet"))
    assert got == want


def test_reasons_and_quarantine(spark, tmp_path):
    t = "2026-01-01 9:00:00"
    data = [
        (1, 10, "a", None, None, t, "f1.csv"),
        (1, 10, "a", None, None, "2026-02-30 10:00:00", "f2.csv"),
        (2, None, "a", None, None, t, "f2.csv"),
        (3, 10, "a", None, None, t, "f2.csv"),
        (3, 10, "a", None, None, t, "f2.csv"),
    ]
    store = TableStore(spark, str(tmp_path / "store"))
    decisions = ingest.ingest_lines(store, _rows(spark, data), RegionDictionary())
    reasons = {(r.file_name, r.reason): r.offending_rows for r in decisions.reasons.collect()}
    assert reasons == {("f2.csv", "bad_value"): 1, ("f2.csv", "null_key"): 1, ("f2.csv", "repeated_key"): 2,
                       ("f2.csv", "stored_key"): 1}
    assert sorted(r.id for r in ingest.stored_addresses(store).collect()) == [1]
    quarantined = store.read(ingest.QUARANTINE).collect()
    assert len(quarantined) == 4 and {r.file_name for r in quarantined} == {"f2.csv"}


def test_file_delivered_again_is_rejected(spark, tmp_path):
    name = "customer_address_20260101.csv"
    first = [(1, 10, " jl a ", "x", "y", "2026-01-01 9:00:00", name), (2, 11, "b", None, None, None, name)]
    store = TableStore(spark, str(tmp_path / "store"))
    stored = lambda: sorted((r.id, r.address) for r in ingest.stored_addresses(store).collect())
    ingest.ingest_day_lines(store, _rows(spark, first), RegionDictionary(), "2026-01-01")
    again = _rows(spark, [(1, 10, "changed", None, None, None, name)])
    with pytest.raises(ingest.RejectedFile):
        ingest.ingest_day_lines(store, again, RegionDictionary(), "2026-01-01")
    assert stored() == [(1, "JL A"), (2, "B")]


def test_repeated_run_is_stored_once(spark, tmp_path):
    rows = _rows(spark, [(1, 10, "a", None, None, None, "f1.csv"), (2, 10, "b", None, None, None, "f2.csv"), (2, 10, "b", None, None, None, "f2.csv")])
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        ingest.ingest_lines(store, rows, RegionDictionary(), run="monday")
        assert [r.id for r in ingest.stored_addresses(store).collect()] == [1]
        assert store.read(ingest.QUARANTINE).count() == 2


def test_daily_file_choice(spark):
    data = [(1, 1, None, None, None, None, "customer_address_20260102.csv"),
            (2, 1, None, None, None, None, "customer_address_20260105.csv")]
    df = _rows(spark, data)
    assert ingest.choose_file_from_lines(df, "2026-01-05") == "customer_address_20260105.csv"
    assert ingest.choose_file_from_lines(df, "2026-01-04") == "customer_address_20260102.csv"
    with pytest.raises(FileNotFoundError):
        ingest.choose_file_from_lines(df, "2026-01-04", fallback=False)
    sel = {r.run_date.isoformat(): (r.chosen_file, r.exact, r.file_rows)
           for r in ingest.select_daily_file(df).collect()}
    assert len(sel) == 365
    assert sel["2026-01-05"] == ("customer_address_20260105.csv", True, 1)
    assert sel["2026-03-01"] == ("customer_address_20260102.csv", False, 1)


def test_landing_folder_round_trip(spark, tmp_path):
    # Made-up landing file with a quoted comma, a quoted line break and CR LF line ends.
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "customer_address_20260315.csv").write_bytes(
        b'id,customer_id,address,city,province,created_at\r\n'
        b'1,10,"Jl. A, No 1",Kota Jakarta Selatan,Prov. Jawa Timur,2026-03-14 9:00:00\r\n'
        b'2,11,"jl b\nblok c",bandung,jawa barat,\r\n'
        b'3,12,,,,'
    )
    store = TableStore(spark, str(tmp_path / "store"))
    dictionary = RegionDictionary(lists={"city_prefix": ("JAKARTA", "BANDUNG"), "city": ("SELATAN", "BARAT"),
                                         "province_prefix": ("JAWA",), "province": ("TIMUR", "BARAT")})
    ingest.ingest_day_folder(spark, str(landing), store, dictionary, str(tmp_path / "archive"), "2026-03-15")
    rows = sorted(ingest.stored_addresses(store).collect(), key=lambda r: r.id)
    assert [(r.id, r.address, r.city, r.province) for r in rows] == [
        (1, "JL. A, NO 1", "JAKARTA SELATAN", "JAWA TIMUR"),
        (2, "JL B BLOK C", "BANDUNG", "JAWA BARAT"),
        (3, None, None, None),
    ]
    assert (tmp_path / "archive" / "customer_address_20260315.csv").exists()
    assert not (landing / "customer_address_20260315.csv").exists()
