"""Reports on small invented tables with expected rows."""

import pytest

from armada.plans import marts, regions
from armada.sinks import TableStore
from armada.sources import RegionDictionary

LINES = "customer_id long, id long, address string, city string, province string, created_at string, file_name string"


@pytest.mark.parametrize("chunk", [3, 1_000_000])
def test_address_changes(spark, monkeypatch, chunk):
    monkeypatch.setattr(regions, "CHUNK_IDS", chunk)
    cities = {1: ["a", None, "A "], 2: ["a", "", "b"], 3: ["a", "b", "a"], 4: [None, "a"], 5: ["x"]}
    rows = [(c, 10 * c + i, None, city, "p" if (c, i) != (3, 1) else "q", None, "f2") for c, names in cities.items() for i, city in enumerate(names)]
    rows += [(5, 50, None, "other", "q", None, "f3"), rows[0]]
    got = regions.address_changes_per_customer(spark.createDataFrame(rows, LINES), RegionDictionary())
    assert sorted(map(tuple, got.collect())) == [(1, 3, 0, 0, 0), (2, 3, 1, 0, 1), (3, 3, 2, 2, 2), (4, 2, 0, 0, 0), (5, 1, 0, 0, 0)]


def test_partition_sizes(spark, tmp_path):
    mart = spark.createDataFrame([("2026", 1), ("2026", 2), ("", 3), (None, 4), ("a/b", 5)], "periode string, n int")
    got = marts.partition_sizes(TableStore(spark, str(tmp_path)), {"m": mart}).collect()
    assert {(r.table_name, r.periode): r["rows"] for r in got} == {("m", "2026"): 2, ("m", ""): 1, ("m", None): 1, ("m", "a/b"): 1}
    assert sum(r.bytes for r in got) == sum(p.stat().st_size for p in tmp_path.rglob("part-*.parquet"))


def test_tables_are_published_together(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    table = lambda n: spark.range(n)
    store.replace_many({"a": table(1), "b": table(1)})
    write, calls = store.fs.write_text, []

    def fails_at_second(path, text):
        calls.append(path)
        if len(calls) == 2:
            raise OSError("disk full")
        write(path, text)

    monkeypatch.setattr(store.fs, "write_text", fails_at_second)
    with pytest.raises(OSError):
        store.replace_many({"a": table(2), "b": table(2)})
    assert [store.read(name).count() for name in "ab"] == [1, 1]
