"""Structured Streaming ingest of the daily address landing files.

The file source takes every new ``customer_address_*.csv`` of the landing
folder; each micro-batch is handed to :func:`armada.plans.ingest.ingest_lines`
through ``foreachBatch``, which decides its files in name order against
the stored ids, appends accepted files and quarantines rejected ones.  A file with a broken
line or a value of the wrong type is one of these; the stream goes on.

Exactly-once in practice:

* the checkpoint records which files were taken, so a restart continues
  where it stopped and a file is never read twice;
* a batch's lines, rejected lines and file names are published in one commit.  If the
  batch is replayed (crash between that commit and Spark's own), it is
  found to be stored and not loaded again;
* a file delivered again under the same name is skipped even if the source offers it again.

A file is moved to the archive once Spark has committed its batch, so a replayed batch finds
its files: when the next batch begins, and at the end of a run.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from armada.plans.ingest import ADDRESS, ingest_lines
from armada.sinks import TableStore
from armada.sources import FileNotDelivered, RegionDictionary, delivered_lines, landing_options

LANDING_LOG = "landing_log"

#: Files are read however old they are when they arrive.
ANY_AGE = "36500d"


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, multiline: bool = True) -> DataFrame:
    """Landing lines as a stream, with the ``file_name`` of each."""
    reader = landing_options(spark.readStream, multiline).option("pathGlobFilter", "customer_address_*.csv").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return delivered_lines(reader.csv(landing))


def archive_loaded(store: TableStore, landing: str, archive: str, without: str | None = None) -> None:
    """Move the landing files of stored batches to ``archive``, except those of one batch.

    Files that the archive already holds were delivered again; they stay.
    """
    left = set(store.fs.list_names(landing)) - set(store.fs.list_names(archive))
    if left and store.exists(LANDING_LOG):
        named = store.spark.createDataFrame([(n,) for n in left], "file_name string")
        for (name,) in named.join(store.read(LANDING_LOG, without=without), "file_name", "left_semi").collect():
            store.fs.move(f"{landing.rstrip('/')}/{name}", f"{archive.rstrip('/')}/{name}")


def ingest_batch(
    store: TableStore, dictionary: RegionDictionary, landing: str, checkpoint: str,
    archive: str | None = None, after_append: Callable[[str], None] | None = None,
):
    """The ``foreachBatch`` function of the landing stream.

    Batches are numbered within a checkpoint, so their parts in the store are named after both.
    ``after_append`` gets that name.  It runs only if the batch stored a file, and
    again if the batch is replayed.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        run = f"{json.loads(store.fs.read_text(f'{checkpoint}/metadata'))['id']}-{batch_id}"
        if archive:
            archive_loaded(store, landing, archive, without=run)
        if run not in store.parts(LANDING_LOG):
            lines = store.stage(batch, "micro-batch")
            if store.exists(LANDING_LOG):
                lines = lines.join(store.read(LANDING_LOG), "file_name", "left_anti")
            ingest_lines(store, lines, dictionary, run, {LANDING_LOG: lines.select("file_name").distinct()})
        if after_append is not None and run in store.parts(ADDRESS):
            after_append(run)

    return process


def run_landing_stream(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    dictionary: RegionDictionary,
    checkpoint: str,
    archive: str | None = None,
    max_files_per_trigger: int | None = None,
    after_append: Callable[[str], None] | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run the ingest stream.

    Without ``processing_time`` it loads and archives every file there is, and returns the
    finished query.  Otherwise it returns the running query, which looks for new files
    at that interval.
    """
    writer = (
        landing_stream(spark, landing, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest_batch(store, dictionary, landing, checkpoint, archive, after_append))
    )
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if archive:
        archive_loaded(store, landing, archive)
    return query


def stop_after_file(query: StreamingQuery, store: TableStore, name: str, timeout: _dt.timedelta = _dt.timedelta(hours=6), poll_seconds: float = 60) -> None:
    """Let a running ingest stream go on until it has taken the file ``name``, then stop it.

    Raises :class:`FileNotDelivered`, with the stream stopped, if that takes longer than
    ``timeout``, and the stream's own error if it fails.
    """
    deadline = time.monotonic() + timeout.total_seconds()
    try:
        while not (store.exists(LANDING_LOG) and store.read(LANDING_LOG).where(F.col("file_name") == name).count()):
            left = deadline - time.monotonic()
            if left <= 0:
                raise FileNotDelivered(f"{name} did not arrive within {timeout}")
            query.awaitTermination(min(poll_seconds, left))
        query.processAllAvailable()
    finally:
        query.stop()
