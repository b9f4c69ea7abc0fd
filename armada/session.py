"""Session settings and shared working locations.

Jobs never assume a machine-local folder: everything they stage (checkpoints,
staged tables, quarantines) lives under the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for.  AQE coalesces the small shuffles of the
# marts, splits the skewed fleet-customer partitions in joins, and turns
# sort-merge joins into broadcast joins only after measuring the real size.
# Rows may hold texts or sets of a hundred kilobytes, so Arrow batches are short.
RECOMMENDED_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``.
    Raises when neither is set: jobs must not invent a local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the driver and all executors"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/armada/{name}-{uuid.uuid4().hex[:12]}"


def run_timestamp(now: _dt.datetime | None = None) -> _dt.datetime:
    """One wall-clock time for a whole refresh, truncated to whole seconds."""
    now = now or _dt.datetime.now()
    return now.replace(microsecond=0, tzinfo=None)


def timestamp_literal(ts: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on any time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
