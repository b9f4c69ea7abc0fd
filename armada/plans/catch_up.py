"""Catch up on many daily address runs at once.

Has the effect of running the daily job on every day in turn: each run picks
its own day's file, else the first one by name still in the landing folder,
stores it or rejects it whole, and moves a stored file to the archive.

A file's own faults are found for all files in one pass.  What is left of the
order of runs is which files repeat each other's ids.  Only names of files pass
through the driver, as in any folder listing; all lines are written in one job.

:func:`run_scheduled_days` does the same for runs that each wait for their own day's file.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.fs import FileSystem
from armada.operators.acceptance import faultless_files
from armada.plans.ingest import (
    ADDRESS, STORED_SCHEMA, archive_stored, ingest_lines, landing_lines, read_landing_files, standardise, stored_addresses,
)
from armada.sinks import TableStore
from armada.sources import FileNotDelivered, RegionDictionary, daily_file_name

log = logging.getLogger(__name__)

SCHEDULED_SCHEMA = "run_date date, outcome string, waited_minutes int, rows_written bigint, stored_rows bigint"
RUNS_SCHEMA = "run_date date, file_name string, outcome string, rows_written bigint"


def files_sharing_ids(lines: DataFrame) -> DataFrame:
    """(file_name, other): pairs of files that hold a common id, both ways.

    Ids held by the same files are taken together first, so the work follows the
    number of files, not of lines.
    """
    holders = lines.groupBy("id").agg(F.array_sort(F.collect_set("file_name")).alias("files"))
    holders = holders.where(F.size("files") > 1).select("files").distinct()
    pairs = holders.select(F.explode("files").alias("file_name"), "files").select("file_name", F.explode("files").alias("other"))
    return pairs.where("file_name <> other").distinct()


def plan_runs(
    names: list[str], rows: dict[str, int], sharing: dict[str, set[str]], first: _dt.date, last: _dt.date
) -> list[tuple[_dt.date, str | None, str, int]]:
    """What every run from ``first`` to ``last`` picks and whether it loads it.

    ``rows`` has the line count of files without faults of their own, ``sharing``
    the files that hold ids of a file.  Files named for a day of the range arrive
    on that day, all others lie in the folder from the start.
    """
    days = [first + _dt.timedelta(n) for n in range((last - first).days + 1)]
    to_come = {daily_file_name(day) for day in days} & set(names)
    waiting = {n for n in names if n.endswith(".csv")} - to_come
    loaded, runs = set(), []
    for day in days:
        own = daily_file_name(day)
        if own in to_come:
            waiting.add(own)
        picked = own if own in waiting else min(waiting, default=None)
        if picked is None:
            runs.append((day, None, "no_file", 0))
        elif picked in rows and not sharing.get(picked, set()) & loaded:
            waiting.remove(picked)
            loaded.add(picked)
            runs.append((day, picked, "loaded", rows[picked]))
        else:
            runs.append((day, picked, "rejected", 0))
    return runs


def run_days(
    spark: SparkSession, landing: str, archive: str, store: TableStore, dictionary: RegionDictionary,
    first: _dt.date, last: _dt.date, multiline: bool = True,
) -> DataFrame:
    """Run the daily ingest for all days from ``first`` to ``last``.

    Returns one row per day: the file picked, the outcome (``loaded``,
    ``rejected`` or ``no_file``) and the rows written.  Loaded files are moved to
    ``archive`` after their lines are stored; rejected ones stay.  Files that were
    stored but not moved when a run broke off are moved first.
    """
    fs = FileSystem(spark)
    archive_stored(store, landing, archive)
    landing, archive = landing.rstrip("/"), archive.rstrip("/")
    names = [n for n in fs.list_names(landing) if n.endswith(".csv")]
    if not names:
        return spark.createDataFrame(plan_runs([], {}, {}, first, last), RUNS_SCHEMA)
    lines = landing_lines(store, read_landing_files(spark, landing, names, multiline))
    stored = stored_addresses(store).select("id") if store.exists(ADDRESS) else None
    valid = store.stage(faultless_files(lines, stored), "faultless-files")
    sharing: dict[str, set[str]] = {}
    for name, other in files_sharing_ids(lines.join(valid, "file_name", "left_semi")).collect():
        sharing.setdefault(name, set()).add(other)
    runs = plan_runs(names, {r.file_name: r.rows_read for r in valid.collect()}, sharing, first, last)
    loaded = [(name,) for _, name, outcome, _ in runs if outcome == "loaded"]
    if loaded:
        chosen = lines.join(spark.createDataFrame(loaded, "file_name string"), "file_name", "left_semi")
        with store.release() as release:
            release.append(ADDRESS, standardise(chosen, dictionary).select(*STORED_SCHEMA.fieldNames()), f"{first} to {last} {uuid.uuid4().hex}")
    for (name,) in loaded:
        fs.move(f"{landing}/{name}", f"{archive}/{name}")
    return spark.createDataFrame(runs, RUNS_SCHEMA)


def run_scheduled_days(
    spark: SparkSession, landing: str, archive: str, store: TableStore, dictionary: RegionDictionary,
    first: _dt.date, last: _dt.date, wait: Callable[[_dt.date], _dt.timedelta], timeout: _dt.timedelta = _dt.timedelta(hours=6),
) -> DataFrame:
    """Run the scheduled ingest for all days from ``first`` to ``last``.

    Each run waits only for the file named for its day.  ``wait`` returns how long that took, or
    raises :class:`FileNotDelivered` once ``timeout`` has passed; the error is logged and the
    run ends.  As files are named for their days, all that came in time are
    then judged in one pass in the order of the runs.

    Returns one row per day: ``loaded``, ``rejected`` or ``timed_out``, the minutes waited, the
    rows written and those stored after the run.  Loaded files go to ``archive``.
    """
    archive_stored(store, landing, archive)
    stored = stored_addresses(store).count()
    waited: dict[_dt.date, _dt.timedelta | None] = {}
    for day in (first + _dt.timedelta(n) for n in range((last - first).days + 1)):
        try:
            waited[day] = wait(day)
        except FileNotDelivered as missing:
            log.error("run of %s: %s", day, missing)
            waited[day] = None
    names = [daily_file_name(day) for day, time in waited.items() if time is not None]
    loaded = {}
    if names:
        decisions = ingest_lines(store, read_landing_files(spark, landing, names), dictionary)
        loaded = {r.file_name: r.rows_read for r in decisions.files.where("accepted").collect()}
    for name in loaded:
        store.fs.move(f"{landing.rstrip('/')}/{name}", f"{archive.rstrip('/')}/{name}")
    runs = []
    for day, time in waited.items():
        rows = loaded.get(daily_file_name(day), 0)
        outcome = "timed_out" if time is None else "loaded" if daily_file_name(day) in loaded else "rejected"
        stored += rows
        runs.append((day, outcome, int((timeout if time is None else time).total_seconds() // 60), rows, stored))
    return spark.createDataFrame(runs, SCHEDULED_SCHEMA)
