"""Ingest of the daily address landing files into the address table.

A landing file is appended whole or rejected whole (see
:mod:`armada.operators.acceptance` for the rules and for how files are
decided in name order without a per-file loop).  Accepted lines are
cleaned (white space, case, line feeds), their city and province mapped by
the region dictionary, and created_at typed.  The address table grows by one part
for each run, published in one commit with the lines that the run rejected.  A file that
is delivered again is rejected, because its ids are stored.

Two entry shapes share the same logic:

* ``*_lines`` functions take the landing lines as a DataFrame carrying a
  ``file_name`` column (e.g. an already-landed table);
* ``*_folder`` functions read ``customer_address_yyyyMMdd.csv`` files from a
  landing folder and move every processed file to an archive folder.  If a run broke off
  between storing and moving, the next one moves what is stored first.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armada.contracts import ADDRESS_TABLE
from armada.fs import FileSystem
from armada.functions import clean_text, datetime_text_ok, map_region, parse_datetime_text
from armada.operators.acceptance import FileDecisions, decide_files
from armada.session import checkpoint_root, workspace
from armada.sinks import TableStore
from armada.sources import (
    RegionDictionary,
    Tables,
    daily_file_name,
    delivered_lines,
    landing_options,
    load_region_dictionary,
    read_csv_text,
    resolve_daily_file,
)

log = logging.getLogger(__name__)

ADDRESS = ADDRESS_TABLE.name
QUARANTINE = f"{ADDRESS}_quarantine"
#: Columns of the address table; each stored row also names its landing file.
ADDRESS_SCHEMA = ADDRESS_TABLE.schema
STORED_SCHEMA = T.StructType([*ADDRESS_SCHEMA.fields, T.StructField("file_name", T.StringType())])
#: Rejected lines as delivered.
QUARANTINE_COLUMNS = ("id", "customer_id", "address", "city", "province", "created_at", "record", "reasons", "file_name")
DEFAULT_RUN_DATE = _dt.date(2026, 3, 15)
PREVIEW_FILE = "customer_address_20260315.csv"
PREVIEW_ROWS = 3


class RejectedFile(ValueError):
    """A landing file broke a rule and was not appended."""


def standardise(lines: DataFrame, dictionary: RegionDictionary) -> DataFrame:
    """Typed, cleaned and region-mapped address rows (one projection)."""
    cols = {
        "id": F.col("id").cast("bigint"),
        "customer_id": F.col("customer_id").cast("bigint"),
        "address": clean_text(F.col("address")),
        "city": map_region(clean_text(F.col("city")), dictionary.prefixes("city"), dictionary.qualifiers("city")),
        "province": map_region(
            clean_text(F.col("province")), dictionary.prefixes("province"), dictionary.qualifiers("province")
        ),
        "created_at": parse_datetime_text(F.col("created_at").cast("string")),
    }
    extra = [c for c in lines.columns if c not in cols]
    return lines.select(*[e.alias(n) for n, e in cols.items()], *extra)


def stored_addresses(store: TableStore) -> DataFrame:
    """The address table, with the file each row came from."""
    return store.read_or_empty(ADDRESS, STORED_SCHEMA)


def landing_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Landing lines with typed ids, staged because they are read several times.

    Texts that are no numbers are kept in ``id_text`` and ``customer_id_text``.
    """
    checkpoint_root(lines.sparkSession)
    number = {c: F.col(c).try_cast("bigint") for c in ("id", "customer_id")}
    return store.stage(
        lines.select(
            *[n.alias(c) for c, n in number.items()],
            *[F.when(n.isNull(), F.col(c).cast("string")).alias(f"{c}_text") for c, n in number.items()],
            "address", "city", "province",
            F.col("created_at").cast("string").alias("created_at"),
            (F.col("record") if "record" in lines.columns else F.lit(None)).cast("string").alias("record"),
            "file_name",
        ),
        "landing-lines",
    )


def judged_lines(
    store: TableStore, lines: DataFrame, dictionary: RegionDictionary, stored_ids: DataFrame | None = None
) -> tuple[FileDecisions, DataFrame, DataFrame]:
    """Decide every file of ``lines`` in name order.

    Returns the decisions, the cleaned lines to append and the rejected lines
    with their reasons.
    """
    lines = landing_lines(store, lines)
    decisions = decide_files(lines, stored_ids)
    decisions = replace(
        decisions, files=store.stage(decisions.files, "file-decisions"), reasons=store.stage(decisions.reasons, "file-reasons")
    )
    accepted = standardise(decisions.accepted_lines, dictionary).select(*STORED_SCHEMA.fieldNames())
    reasons = decisions.reasons.groupBy("file_name").agg(
        F.concat_ws(",", F.array_sort(F.collect_list("reason"))).alias("reasons")
    )
    as_delivered = {c: F.coalesce(F.col(f"{c}_text"), F.col(c).cast("string")) for c in ("id", "customer_id")}
    rejected = lines.withColumns(as_delivered).join(reasons, "file_name").select(*QUARANTINE_COLUMNS)
    return decisions, accepted, rejected


def ingest_lines(
    store: TableStore, lines: DataFrame, dictionary: RegionDictionary, run: str | None = None,
    also_append: dict[str, DataFrame] | None = None,
) -> FileDecisions:
    """Decide every file of ``lines`` in name order, append the accepted
    ones and quarantine the rejected ones with their reasons.

    All of it is published in one commit, with the rows of ``also_append`` by table.  A
    ``run`` that is repeated replaces what its first attempt stored.
    """
    run = run or uuid.uuid4().hex
    stored = store.read(ADDRESS, without=run).select("id") if store.exists(ADDRESS) else None
    decisions, accepted, rejected = judged_lines(store, lines, dictionary, stored)
    with store.release() as release:
        for name, rows in (also_append or {}).items():
            release.append(name, rows, run)
        if decisions.any_accepted() or run in store.parts(ADDRESS):
            release.append(ADDRESS, accepted, run)
        if not decisions.reasons.isEmpty():
            release.append(QUARANTINE, rejected, run)
    return decisions


def choose_file_from_lines(lines: DataFrame, run_date, fallback: bool = True) -> str:
    """The exact dated file if any line carries it, else the smallest name."""
    exact = daily_file_name(run_date)
    if not lines.where(F.col("file_name") == exact).limit(1).isEmpty():
        return exact
    if not fallback:
        raise FileNotFoundError(f"no landing file {exact}")
    first = lines.agg(F.min("file_name")).first()[0]
    if first is None:
        raise FileNotFoundError(f"no landing file for {run_date}")
    return first


def ingest_day_lines(
    store: TableStore, lines: DataFrame, dictionary: RegionDictionary, run_date=DEFAULT_RUN_DATE, fallback: bool = True
) -> str:
    """Daily job over landing lines: pick the run date's file, check its
    values, append it all or nothing.  Returns the file name; raises
    :class:`RejectedFile` (nothing written) when the file is refused."""
    chosen = choose_file_from_lines(lines, run_date, fallback)
    day = lines.where(F.col("file_name") == chosen)
    decisions = ingest_lines(store, day, dictionary)
    status = decisions.files.first()
    if status is None or not status.accepted:
        why = [(r.reason, r.offending_rows) for r in decisions.reasons.collect()]
        raise RejectedFile(f"{chosen} rejected: {why}")
    log.info("ingested %s: %d rows", chosen, status.rows_read)
    return chosen


# -- landing folders ------------------------------------------------------------
def archive_stored(store: TableStore, landing: str, archive: str) -> None:
    """Move files whose lines are stored, which an interrupted run left behind.

    A file that the archive already holds was delivered again; it stays to be judged.
    """
    left = set(store.fs.list_names(landing)) - set(store.fs.list_names(archive))
    if left and store.exists(ADDRESS):
        named = store.spark.createDataFrame([(n,) for n in left], "file_name string")
        for (name,) in named.join(stored_addresses(store), "file_name", "left_semi").collect():
            store.fs.move(f"{landing.rstrip('/')}/{name}", f"{archive.rstrip('/')}/{name}")


def read_landing_files(spark: SparkSession, landing: str, names: list[str], multiline: bool = True) -> DataFrame:
    """Lines of the files ``names`` of a folder; a faulty file does not end the read.

    The folder is listed once, which is faster than looking up every file.
    """
    rows = landing_options(spark.read, multiline).option("pathGlobFilter", "*.csv").csv(landing)
    return delivered_lines(rows).where(F.col("file_name").isin(names))


def ingest_folder(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    dictionary: RegionDictionary,
    archive: str,
    multiline: bool = True,
) -> FileDecisions:
    """Backfill every ``customer_address_*.csv`` of ``landing`` in name order
    and move each processed file into ``archive``."""
    fs = FileSystem(spark)
    archive_stored(store, landing, archive)
    names = [n for n in fs.list_names(landing) if n.startswith("customer_address_") and n.endswith(".csv")]
    if not names:
        raise FileNotFoundError(f"no landing files in {landing}")
    decisions = ingest_lines(store, read_landing_files(spark, landing, names, multiline), dictionary)
    for n in names:
        fs.move(f"{landing.rstrip('/')}/{n}", f"{archive.rstrip('/')}/{n}")
    return decisions


def ingest_day_folder(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    dictionary: RegionDictionary,
    archive: str,
    run_date=DEFAULT_RUN_DATE,
    fallback: bool = True,
    multiline: bool = True,
) -> str:
    """Daily job: resolve the run date's file (exact, else first by name), read it
    by column name, append it all or nothing, archive it.  Returns its name."""
    archive_stored(store, landing, archive)
    path = resolve_daily_file(spark, landing, run_date, fallback)
    chosen = ingest_day_lines(store, read_csv_text(spark, path, multiline), dictionary, run_date, fallback=True)
    FileSystem(spark).move(path, f"{archive.rstrip('/')}/{chosen}")
    return chosen


# -- reports on landing lines ------------------------------------------------------
def read_landing_typed(lines: DataFrame) -> DataFrame:
    """Per file: lines, whether every value fits its type, bad value count."""
    return lines.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.count_if(~datetime_text_ok(F.col("created_at"))).alias("bad_values"),
    ).select("file_name", "rows", (F.col("bad_values") == 0).alias("ok"), "bad_values")


def select_daily_file(lines: DataFrame, year: int = 2026) -> DataFrame:
    """For each date of ``year``: the file the daily job would load."""
    spark = lines.sparkSession
    files = lines.groupBy("file_name").agg(F.count("*").alias("file_rows"))
    first_file = files.agg(F.min("file_name")).scalar()
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(_dt.date(year, 1, 1)), F.lit(_dt.date(year, 12, 31)))).alias("run_date")
    )
    exact = F.concat(F.lit("customer_address_"), F.date_format("run_date", "yyyyMMdd"), F.lit(".csv"))
    dated = days.withColumn("_exact", exact).join(
        files.select(F.col("file_name").alias("_exact")).withColumn("exact", F.lit(True)), "_exact", "left"
    )
    chosen = dated.select(
        "run_date",
        F.when(F.col("exact"), F.col("_exact")).otherwise(first_file).alias("chosen_file"),
        F.coalesce(F.col("exact"), F.lit(False)).alias("exact"),
    )
    return chosen.join(files.withColumnRenamed("file_name", "chosen_file"), "chosen_file", "left").select(
        "run_date", "chosen_file", "exact", F.coalesce("file_rows", F.lit(0)).cast("bigint").alias("file_rows")
    )


def preview_addresses(lines: DataFrame, dictionary: RegionDictionary, file_name: str = PREVIEW_FILE) -> DataFrame:
    """The first three cleaned and mapped lines of one file, by id."""
    day = lines.where(F.col("file_name") == file_name).dropDuplicates(["id"])
    return (
        standardise(day, dictionary)
        .select("id", "customer_id", "address", "city", "province")
        .orderBy("id")
        .limit(PREVIEW_ROWS)
    )


# -- jobs over a folder of tables ----------------------------------------------
def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, workspace(spark, "addresses"))


def address_file_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lines of rejected files, and report why they were rejected."""
    t, store = Tables(spark, folder), _store(spark)
    decisions, _, rejected = judged_lines(store, t.customer_address, load_region_dictionary(t.region_keywords))
    store.replace(QUARANTINE, rejected)
    return decisions.reasons


def landing_file_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the files without storing any."""
    files = decide_files(landing_lines(_store(spark), Tables(spark, folder).customer_address)).files
    written = F.when(F.col("accepted"), F.col("rows_read")).otherwise(0).cast("bigint")
    return files.select("file_name", "rows_read", written.alias("rows_written"), "accepted")


def read_landing_typed_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_typed(Tables(spark, folder).customer_address)


def select_daily_file_job(spark: SparkSession, folder: str) -> DataFrame:
    return select_daily_file(Tables(spark, folder).customer_address)


def preview_addresses_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return preview_addresses(t.customer_address, load_region_dictionary(t.region_keywords))
