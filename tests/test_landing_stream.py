"""The landing stream over made-up files: faulty ones, replays, archive and deadline."""

import datetime as dt
import os

import pytest

from armada.plans.ingest import QUARANTINE, ingest_folder, stored_addresses
from armada.sinks import TableStore
from armada.sources import FileNotDelivered, RegionDictionary, wait_for_file
from armada.streaming.landing import run_landing_stream, stop_after_file

HEADER = "id,customer_id,address,city,province,created_at\n"
FAULTY = {
    "customer_address_20260101.csv": HEADER + "1,1,a,,,\nx2,1,b,,,\n",
    "customer_address_20260102.csv": HEADER + "2,1,a,,,\n3,1,too,many,columns,,,\n",
    "customer_address_20260103.csv": HEADER + '4,1,"never closed,,,\n5,1,b,,,\n',
    "customer_address_20260104.csv": "customer_id,id,address,city,province,created_at\n1,6,a,,,\n",
    "customer_address_20260105.csv": HEADER + "7,,a,,,\n",
}
GOOD = {"customer_address_20260106.csv": HEADER + "1,1,a,,,\n", "customer_address_20260107.csv": HEADER.upper() + '8,2,"b, c\nd",,,2026-01-07 9:00:00\n'}


def deliver(folder, files, second=0):
    folder.mkdir(exist_ok=True)
    for at, (name, text) in enumerate(files.items()):
        (folder / name).write_text(text)
        os.utime(folder / name, (1_700_000_000 + second + at,) * 2)


def outcome(store):
    reasons = {(r.file_name, r.reasons) for r in store.read(QUARANTINE).collect()}
    return sorted((r.id, r.address) for r in stored_addresses(store).collect()), reasons


WANTED = (
    [(1, "A"), (8, "B, C D")],
    {(name, "null_key" if "0105" in name else "bad_value") for name in FAULTY},
)


@pytest.mark.parametrize("at_once", [3, 100])
def test_faulty_files_are_quarantined_and_later_ones_load(spark, tmp_path, at_once):
    store = TableStore(spark, str(tmp_path / "store"))
    deliver(tmp_path / "landing", FAULTY | GOOD)
    run = lambda: run_landing_stream(
        spark, str(tmp_path / "landing"), store, RegionDictionary(), str(tmp_path / "checkpoint"), str(tmp_path / "archive"), at_once
    )
    run()
    assert outcome(store) == WANTED
    assert {r.id for r in store.read(QUARANTINE).collect()} >= {"1", "x2", "2"}
    assert sorted(p.name for p in (tmp_path / "archive").glob("*.csv")) == sorted(FAULTY | GOOD)
    assert not list((tmp_path / "landing").glob("*.csv"))

    # A crash before Spark commits the last batch: it is replayed, though its files are archived.
    last = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink()
    deliver(tmp_path / "landing", {"customer_address_20260108.csv": HEADER + "9,3,c,,,\n"}, second=100)
    run()
    assert outcome(store) == (WANTED[0] + [(9, "C")], WANTED[1])
    assert not list((tmp_path / "landing").glob("*.csv"))


def test_folder_backfill_gives_the_same(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    deliver(tmp_path / "landing", FAULTY | GOOD)
    ingest_folder(spark, str(tmp_path / "landing"), store, RegionDictionary(), str(tmp_path / "archive"))
    assert outcome(store) == WANTED


def test_interrupted_backfill_archives_what_it_stored(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    deliver(tmp_path / "landing", GOOD)

    def fails(*_):
        raise OSError("archive not reachable")

    with monkeypatch.context() as patch:
        patch.setattr("armada.fs.FileSystem.move", fails)
        with pytest.raises(OSError):
            ingest_folder(spark, str(tmp_path / "landing"), store, RegionDictionary(), str(tmp_path / "archive"))
    deliver(tmp_path / "landing", {"customer_address_20260109.csv": HEADER + "9,3,c,,,\n"})
    ingest_folder(spark, str(tmp_path / "landing"), store, RegionDictionary(), str(tmp_path / "archive"))
    assert [r.id for r in stored_addresses(store).orderBy("id").collect()] == [1, 8, 9]
    assert not store.exists(QUARANTINE) and len(list((tmp_path / "archive").glob("*.csv"))) == 3


def test_stream_stops_at_its_file_or_deadline(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    deliver(tmp_path / "landing", GOOD)
    start = lambda: run_landing_stream(spark, str(tmp_path / "landing"), store, RegionDictionary(), str(tmp_path / "checkpoint"), processing_time="1 second")
    query = start()
    stop_after_file(query, store, "customer_address_20260107.csv", dt.timedelta(minutes=2), poll_seconds=0.5)
    assert not query.isActive and stored_addresses(store).count() == 2
    query = start()
    with pytest.raises(FileNotDelivered, match="customer_address_20260108.csv"):
        stop_after_file(query, store, "customer_address_20260108.csv", dt.timedelta(seconds=3), poll_seconds=0.5)
    assert not query.isActive


def test_waiting_for_a_file():
    clock = [0]

    def sleep(seconds):
        clock[0] += seconds

    hour = dt.timedelta(hours=1)
    wait = lambda minute: wait_for_file(lambda: clock[0] >= 60 * minute, "f.csv", timeout=hour, sleep=sleep)
    assert wait(0) == dt.timedelta() and wait(59.5) == hour
    clock[0] = 0
    assert wait(60) == hour
    clock[0] = 0
    with pytest.raises(FileNotDelivered, match="f.csv"):
        wait(60.1)
