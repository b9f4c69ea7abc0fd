"""Daily landing files ``customer_address_yyyyMMdd.csv``.

* :func:`daily_file_name` / :func:`resolve_daily_file` - the file a daily run
  loads: the exact dated file, else the first ``*.csv`` by name.
* :func:`wait_for_file` - wait for a file up to a deadline.
* :func:`read_landing_csv` - typed read by column name that fails on a value
  that does not fit its type.
* :func:`landing_options` / :func:`delivered_lines` - many files at once, in a batch or
  a stream, where a faulty file must not end the read.
* :func:`read_csv_folder` - every CSV of a folder as a table named after the
  file (the seed load).
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armada.fs import FileSystem
from armada.functions.dates import datetime_text_ok, parse_datetime_text

LANDING_PREFIX = "customer_address_"
LANDING_COLUMNS = ("id", "customer_id", "address", "city", "province", "created_at")
#: Holds the text of a line that can't be split into the columns.
RECORD = "record"
LANDING_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in (*LANDING_COLUMNS, RECORD)])


# A bare empty field reads as null and a quoted empty field ("") as the empty
# string only when Spark's nullValue is a text no file contains; the default
# ("") would turn both into null.
NULL_SENTINEL = "\u0000"


class BadLandingFile(ValueError):
    """A landing file holds a value that does not fit its column type."""


class FileNotDelivered(TimeoutError):
    """A file did not arrive before its deadline."""


def wait_for_file(
    arrived: Callable[[], bool],
    name: str,
    poll: _dt.timedelta = _dt.timedelta(minutes=1),
    timeout: _dt.timedelta = _dt.timedelta(hours=6),
    sleep: Callable[[float], None] = time.sleep,
) -> _dt.timedelta:
    """Look for a file every ``poll`` until it is there; returns the time waited.

    A file found exactly at the deadline is in time.  After that
    :class:`FileNotDelivered` names the file.
    """
    waited = _dt.timedelta()
    while not arrived():
        if waited >= timeout:
            raise FileNotDelivered(f"{name} did not arrive within {timeout}")
        step = min(poll, timeout - waited)
        sleep(step.total_seconds())
        waited += step
    return waited


def daily_file_name(run_date: _dt.date | str) -> str:
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    return f"{LANDING_PREFIX}{run_date.strftime('%Y%m%d')}.csv"


def choose_daily_file(names: list[str], run_date: _dt.date | str, fallback: bool = True) -> str:
    """The exact dated name if present, else (with ``fallback``) the smallest
    ``*.csv`` name in binary order; raises when there is none."""
    exact = daily_file_name(run_date)
    csvs = sorted(n for n in names if n.endswith(".csv"))
    if exact in csvs:
        return exact
    if fallback and csvs:
        return csvs[0]
    raise FileNotFoundError(f"no landing file for {run_date}")


def resolve_daily_file(spark: SparkSession, folder: str, run_date, fallback: bool = True) -> str:
    """Full path of the file a daily run loads from ``folder``."""
    names = FileSystem(spark).list_names(folder, files=True)
    return f"{folder.rstrip('/')}/{choose_daily_file(names, run_date, fallback)}"


def _csv_reader(spark: SparkSession, multiline: bool):
    # Quoted fields may hold commas and line breaks; quotes are escaped by
    # doubling.  A bare empty field reads as null, a quoted one as ''.
    return (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_SENTINEL)
        .option("mode", "FAILFAST")
        .option("inferSchema", False)
    )


def landing_options(reader, multiline: bool = True):
    """Set up a batch or stream reader for landing files of any quality.

    Every line is read as text, header lines included.  A line that does not have the
    six columns fills ``record``, so one broken file can't end the read of the others.
    """
    return (
        reader.schema(LANDING_TEXT_SCHEMA)
        .option("header", False)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_SENTINEL)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", RECORD)
    )


def delivered_lines(rows: DataFrame) -> DataFrame:
    """Lines read with :func:`landing_options`, without headers and with their ``file_name``.

    A header that names other columns, or in another order, stays: as a line
    with text for an id it makes the file a faulty one.
    """
    header = F.lit(True)
    for c in LANDING_COLUMNS:
        header = header & F.lower(F.trim(c)).eqNullSafe(c)
    return rows.select("*", F.col("_metadata.file_name").alias("file_name")).where(~header)


def read_csv_text(spark: SparkSession, paths: str | list[str], multiline: bool = True) -> DataFrame:
    """All columns as text, named by the (lower-cased) header, plus ``file_name``.

    ``multiLine`` files cannot be split, so each file is one task; files are
    read in parallel.  Turn it off for files without quoted line breaks.
    """
    df = _csv_reader(spark, multiline).csv(paths)
    df = df.toDF(*[c.strip().lower() for c in df.columns])
    return df.withColumn("file_name", F.col("_metadata.file_name"))


def landing_value_checks(df: DataFrame) -> dict[str, Column]:
    """Per column, a condition that is true when the text fits its type."""
    return {
        "id": F.col("id").isNull() | F.col("id").try_cast("bigint").isNotNull(),
        "customer_id": F.col("customer_id").isNull() | F.col("customer_id").try_cast("bigint").isNotNull(),
        "created_at": datetime_text_ok(F.col("created_at")),
    }


def type_landing_columns(df: DataFrame) -> DataFrame:
    """Cast landing text by column name; an empty created_at reads as null."""
    return df.select(
        F.col("id").try_cast("bigint").alias("id"),
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        F.col("address").cast("string").alias("address"),
        F.col("city").cast("string").alias("city"),
        F.col("province").cast("string").alias("province"),
        parse_datetime_text(F.col("created_at")).alias("created_at"),
        *[c for c in df.columns if c not in LANDING_COLUMNS],
    )


def read_landing_csv(spark: SparkSession, paths: str | list[str], multiline: bool = True) -> DataFrame:
    """Typed read of landing files: fails as a whole on any bad value.

    The check is one aggregate over the files; the returned frame is typed
    lazily from the same scan.
    """
    text = read_csv_text(spark, paths, multiline)
    missing = [c for c in LANDING_COLUMNS if c not in text.columns]
    if missing:
        raise BadLandingFile(f"missing columns {missing}")
    checks = landing_value_checks(text)
    bad = text.agg(*[F.count_if(~ok).alias(c) for c, ok in checks.items()]).first()
    problems = {c: bad[c] for c in checks if bad[c]}
    if problems:
        raise BadLandingFile(f"values that do not fit their type: {problems}")
    return type_landing_columns(text.select(*LANDING_COLUMNS, "file_name"))


def read_csv_folder(spark: SparkSession, folder: str, multiline: bool = True) -> dict[str, DataFrame]:
    """Each ``*.csv`` directly in ``folder`` as text, keyed by the file name
    up to its first dot; headers are lower-cased."""
    out = {}
    for name in FileSystem(spark).list_names(folder, files=True):
        if name.endswith(".csv"):
            df = _csv_reader(spark, multiline).csv(f"{folder.rstrip('/')}/{name}")
            out[name.split(".", 1)[0]] = df.toDF(*[c.strip().lower() for c in df.columns])
    return out
