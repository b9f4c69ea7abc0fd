"""A folder of Parquet tables whose changes are published together.

Parquet has no transactions, so nothing that a reader can see is overwritten:

* every write goes to a new folder ``<root>/<table>/table_version=<n>``;
* a marker in that folder lists the folders the table consists of from then on: the new
  ones, and those of earlier versions that stay.  So replacing one partition
  or appending a batch writes only that part;
* a version counts once the file ``<root>/_commits/<commit>`` exists.  Creating that
  one file publishes all changes of a :class:`Release`; after a failure
  before it, readers still see every table as it was.

A part has a key: its partition folder, or the name of the batch that appended it.
Writing a part again replaces it, so a batch that is run twice is stored once.

One job writes to a store at a time.  Old versions are kept; nothing is ever deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armada.fs import FileSystem

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
COMMITS = "_commits"
VERSION = "table_version"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    # -- versions ----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _written(self, name: str) -> list[int]:
        """Numbers of all version folders, published or not."""
        folders = self.fs.list_names(self.path(name), files=False, dirs=True)
        return sorted(int(d.split("=")[1]) for d in folders if d.startswith(f"{VERSION}="))

    def _marker(self, name: str, version: int) -> dict | None:
        """What a version consists of; None if it was not published."""
        text = self.fs.read_text(f"{self.path(name)}/{VERSION}={version:06d}/{COMMIT_MARKER}")
        marker = json.loads(text) if text else None
        return marker if marker and self.fs.exists(f"{self.root}/{COMMITS}/{marker['commit']}") else None

    def versions(self, name: str) -> list[int]:
        """Published versions, oldest first."""
        return [n for n in self._written(name) if self._marker(name, n)]

    def _current(self, name: str) -> dict | None:
        return next((m for n in reversed(self._written(name)) if (m := self._marker(name, n))), None)

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def parts(self, name: str) -> set[str]:
        """Keys of the parts the table consists of; none if it does not exist."""
        return set((self._current(name) or {"parts": {}})["parts"])

    # -- reads -------------------------------------------------------------
    def read(self, name: str, only: Collection[str] | None = None, without: str | None = None) -> DataFrame:
        """The current version: all of it, ``only`` some parts, or all ``without`` one.

        Partition values keep the type they were written with.
        """
        marker = self._current(name)
        if marker is None:
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        parts = {k: folder for k, folder in marker["parts"].items() if (only is None or k in only) and k != without}
        return self._load(name, T.StructType.fromJson(marker["schema"]), parts)

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        return self.read(name) if self.exists(name) else self.spark.createDataFrame([], schema)

    def _load(self, name: str, schema: T.StructType, parts: dict[str, str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path(name)}/{folder}" for folder in parts.values()]
        rows = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths)
        return rows.select(*[F.col(f"`{c}`") for c in schema.names])

    # -- writes ------------------------------------------------------------
    @contextmanager
    def release(self) -> Iterator[Release]:
        """Changes to several tables that may build on each other.

        Readers of the store see all of them once the block ends, and none if it fails.
        """
        release = Release(self)
        yield release
        release._publish()

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Replace a table; ``df`` may read its current version."""
        with self.release() as release:
            release.replace(name, df, partition_by)

    def replace_many(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Replace all tables or none; returns the rows written to each."""
        with self.release() as release:
            for name, df in tables.items():
                release.replace(name, df)
        return release.rows

    def create_if_absent(self, name: str, schema: T.StructType) -> bool:
        """Create an empty typed table unless one exists; True when created."""
        if self.exists(name):
            return False
        self.replace(name, self.spark.createDataFrame([], schema))
        return True

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to the store's staging folder and read it back, which cuts its lineage."""
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        log.info("%s: %d rows read", label, write_counted(df, path))
        return self.spark.read.schema(df.schema).parquet(path)


def write_counted(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Write ``df`` as Parquet and return its number of rows, counted on the way."""
    counted = Observation()
    writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).write
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return counted.get.get("rows", 0)


class Release:
    """Writes that :meth:`TableStore.release` publishes together.

    Every method returns the rows as written.  ``rows`` has their number by table,
    counted while they are written.
    """

    def __init__(self, store: TableStore):
        self._store = store
        self._markers: dict[str, tuple[str, dict]] = {}
        self.rows: dict[str, int] = {}

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """The whole table, with one folder for each value of ``partition_by``."""
        return self._write(name, df, partition_by, {}, "all")

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> DataFrame:
        """Only the partitions that ``df`` has rows for; the others stay as they are.

        ``df`` may read the table.
        """
        return self._write(name, df, partition_by, self._parts(name), None)

    def append(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """One more part of the table, in place of an earlier one with the same key."""
        return self._write(name, df, None, self._parts(name), key)

    def _parts(self, name: str) -> dict[str, str]:
        pending = self._markers.get(name)
        marker = pending[1] if pending else self._store._current(name)
        return marker["parts"] if marker else {}

    def _write(self, name: str, df: DataFrame, partition_by: str | None, kept: dict[str, str], key: str | None) -> DataFrame:
        store = self._store
        folder = f"{VERSION}={max(store._written(name), default=0) + 1:06d}"
        path = f"{store.path(name)}/{folder}"
        if partition_by:  # one task for each small partition, several for a large one
            df = df.hint("rebalance", partition_by)
        self.rows[name] = write_counted(df, path, partition_by)
        log.info("table %s: %d rows written", name, self.rows[name])
        if partition_by:
            parts = {d: f"{folder}/{d}" for d in store.fs.list_names(path, files=False, dirs=True)}
        else:
            parts = {key: folder}
        schema = df.select(*[F.col(f"`{c}`") for c in df.columns if c != partition_by], *([partition_by] if partition_by else [])).schema
        self._markers[name] = path, {"schema": schema.jsonValue(), "parts": kept | parts}
        return store._load(name, schema, parts)

    def _publish(self) -> None:
        store, commit = self._store, uuid.uuid4().hex
        for path, marker in self._markers.values():
            store.fs.write_text(f"{path}/{COMMIT_MARKER}", json.dumps(marker | {"commit": commit}))
        store.fs.write_text(f"{store.root}/{COMMITS}/{commit}", commit)
