"""Tables stay readable as they were when a change breaks off midway."""

import pytest
from pyspark.sql import functions as F

from armada.plans import marts
from armada.sinks import TableStore

MART = "periode string, vin string, n int"


class Crash(Exception):
    pass


def rows(store, name):
    return sorted(map(tuple, store.read(name).collect()), key=str)


def test_partitions_are_replaced_and_others_stay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("m", spark.createDataFrame([("2024", "a", 1), ("2025", "b", 2), (None, "c", 3)], MART), "periode")
    before = {p for p in tmp_path.rglob("part-*.parquet")}
    marts.refresh_partitions(store, "m", spark.createDataFrame([("2025", "b", 9), ("2025", "x", 4), ("2026", "y", 5)], MART), ["periode", "vin"])
    assert rows(store, "m") == sorted([("a", 1, "2024"), ("b", 9, "2025"), ("x", 4, "2025"), ("y", 5, "2026"), ("c", 3, None)], key=str)
    written = {p.parent.name for p in tmp_path.rglob("m/*/*/part-*.parquet")} - {p.parent.name for p in before}
    assert written == {"periode=2026"} and before <= set(tmp_path.rglob("part-*.parquet"))
    assert dict(store.read("m").dtypes)["periode"] == "string"


def test_crash_while_refreshing_partitions(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    store.replace("m", spark.createDataFrame([("2024", "a", 1), ("2025", "b", 2)], MART), "periode")
    want = rows(store, "m")
    broken = spark.createDataFrame([("2024", "a", 7), ("2025", "b", 8)], MART).withColumn(
        "n", F.when(F.col("vin") == "b", F.raise_error(F.lit("disk full")).cast("int")).otherwise(F.col("n"))
    )
    with pytest.raises(Exception, match="disk full"), store.release() as release:
        release.replace_partitions("m", broken, "periode")
    assert rows(store, "m") == want

    def fails(*_):
        raise Crash

    monkeypatch.setattr(store.fs, "write_text", fails)
    with pytest.raises(Crash):
        marts.refresh_partitions(store, "m", spark.createDataFrame([("2024", "a", 7)], MART), ["periode", "vin"])
    assert rows(store, "m") == want


def test_appends_to_several_tables_show_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    one, two = spark.range(1), spark.range(2)
    with store.release() as release:
        release.append("a", one, "monday")
        release.append("b", two, "monday")
    assert release.rows == {"a": 1, "b": 2}
    with pytest.raises(Crash), store.release() as release:
        release.append("a", two, "tuesday")
        raise Crash
    assert store.parts("a") == {"monday"} and store.read("a").count() == 1
    with store.release() as release:
        release.append("a", two, "monday")
        release.append("a", one.limit(0), "tuesday")
    assert release.rows["a"] == 0 and store.read("a").count() == 2
    assert store.read("a", without="monday").count() == 0 and store.read("a", only=["monday"]).count() == 2
