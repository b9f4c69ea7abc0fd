"""Ordered acceptance of landing files.

Files are taken in binary order of their name.  A file is appended whole or
rejected whole: it is rejected when an id or customer_id is null, an id
occurs twice in it, a value does not fit its column or a line can't be read, or one of
its ids is already stored - by an earlier run or by an earlier file accepted in the
same run.

The last rule makes acceptance sequential, but it only matters for ids that
occur in more than one valid file ("contested" ids).  Every other file is
decided at once; the contested ones are resolved in rounds over a small
table, each round deciding at least the earliest undecided file:

* a file with an accepted earlier file sharing an id is rejected;
* a file none of whose ids occurs in an earlier undecided file is accepted.

Each round is a couple of aggregations on the contested (id, file) pairs,
checkpointed, so nothing passes through the driver and the number of
rounds is the length of the longest chain of files that replay each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armada.functions.dates import datetime_text_ok
from armada.staging import staged

FAULTLESS = "null_key = 0 and bad_value = 0 and repeated_key = 0 and prestored_key = 0"
REASONS = ("bad_value", "null_key", "repeated_key", "stored_key")


@dataclass
class FileDecisions:
    files: DataFrame  # file_name, rows_read, accepted
    reasons: DataFrame  # file_name, reason, offending_rows (rejected files only)
    accepted_lines: DataFrame  # lines of accepted files, as given

    def any_accepted(self) -> bool:
        return not self.files.where("accepted").isEmpty()


def line_faults(lines: DataFrame) -> dict[str, Column]:
    """``null_key`` and ``bad_value`` of a line.

    Lines read from files may carry ``id_text`` and ``customer_id_text``, the texts that
    are no numbers, and ``record``, a line without the expected columns.
    """
    unread = {c: F.col(c).isNotNull() if c in lines.columns else F.lit(False) for c in ("id_text", "customer_id_text", "record")}
    missing = (F.col("id").isNull() & ~unread["id_text"]) | (F.col("customer_id").isNull() & ~unread["customer_id_text"])
    bad = ~datetime_text_ok(F.col("created_at")) | unread["id_text"] | unread["customer_id_text"] | unread["record"]
    return {"null_key": missing & ~unread["record"], "bad_value": bad}


def _file_checks(lines: DataFrame, stored_ids: DataFrame | None) -> DataFrame:
    """Per file: line count and the intrinsic violation counts."""
    per_id = (
        lines.where(F.col("id").isNotNull())
        .groupBy("file_name", "id")
        .agg(F.count("*").alias("n"))
    )
    repeated = (
        per_id.groupBy("file_name")
        .agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).cast("bigint").alias("repeated_key"))
    )
    base = lines.groupBy("file_name").agg(
        F.count("*").alias("rows_read"),
        *[F.count_if(fault).cast("bigint").alias(name) for name, fault in line_faults(lines).items()],
    )
    out = base.join(repeated, "file_name", "left").fillna(0, ["repeated_key"])
    if stored_ids is not None:
        pre = (
            lines.join(stored_ids.select("id"), "id", "left_semi")
            .groupBy("file_name")
            .agg(F.count("*").alias("prestored_key"))
        )
        out = out.join(pre, "file_name", "left").fillna(0, ["prestored_key"])
    else:
        out = out.withColumn("prestored_key", F.lit(0).cast("bigint"))
    return out


def faultless_files(lines: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """(file_name, rows_read) of files that only another new file could block."""
    return _file_checks(lines, stored_ids).where(FAULTLESS).select("file_name", "rows_read")


def _resolve_contested(membership: DataFrame) -> DataFrame:
    """Accept or reject files that share ids with other valid files.

    ``membership``: distinct (id, file_name) of valid files restricted to
    contested ids.  Returns (file_name, accepted).
    """
    if membership.isEmpty():
        return membership.select("file_name", F.lit(True).alias("accepted")).limit(0)
    status = membership.select("file_name").distinct().withColumn("state", F.lit("U")).checkpoint()
    while True:
        undecided = status.where(F.col("state") == "U")
        if undecided.isEmpty():
            return status.select("file_name", (F.col("state") == "A").alias("accepted"))
        m = membership.join(status.where(F.col("state") != "R"), "file_name")
        per_id = m.groupBy("id").agg(
            F.min(F.when(F.col("state") == "A", F.col("file_name"))).alias("min_accepted"),
            F.min(F.when(F.col("state") == "U", F.col("file_name"))).alias("min_undecided"),
        )
        verdict = (
            m.where(F.col("state") == "U")
            .join(per_id, "id")
            .groupBy("file_name")
            .agg(
                F.max(F.col("min_accepted") < F.col("file_name")).alias("blocked"),
                F.min(F.col("min_undecided") == F.col("file_name")).alias("first"),
            )
        )
        status = (
            status.join(verdict, "file_name", "left")
            .select(
                "file_name",
                F.when(F.col("state") != "U", F.col("state"))
                .when(F.col("blocked"), F.lit("R"))
                .when(F.col("first"), F.lit("A"))
                .otherwise(F.lit("U"))
                .alias("state"),
            )
            .checkpoint()
        )


def decide_files(lines: DataFrame, stored_ids: DataFrame | None = None) -> FileDecisions:
    """Decide every file of ``lines`` (columns id, customer_id, created_at,
    file_name, ...) in name order against ``stored_ids`` (column id) stored
    before this run.
    """
    # Per-file and per-contested-id tables are small and read several times.
    checks = staged(_file_checks(lines, stored_ids), "file-checks")
    valid = checks.where(FAULTLESS).select("file_name")
    membership = lines.join(valid, "file_name", "left_semi").select("id", "file_name")  # no valid file repeats an id
    contested_ids = membership.groupBy("id").count().where(F.col("count") > 1).select("id")
    contested = staged(membership.join(contested_ids, "id", "left_semi"), "contested-ids")
    resolved = _resolve_contested(contested)
    accepted_files = staged(
        valid.join(resolved, "file_name", "left").where(F.coalesce(F.col("accepted"), F.lit(True))).select("file_name"),
        "accepted-files",
    )
    accepted_lines = lines.join(accepted_files, "file_name", "left_semi")

    # stored_key: lines whose id an earlier accepted file (or an earlier run) stored.  Accepted
    # files share no id, so a line meets one stored row at most, and only rejected files have such lines.
    rejected_lines = lines.join(checks.join(accepted_files, "file_name", "left_anti"), "file_name", "left_semi")
    stored_later = (
        rejected_lines.select("id", "file_name")
        .join(accepted_lines.select("id", F.col("file_name").alias("stored_by")), "id")
        .where(F.col("stored_by") < F.col("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("run_stored_key"))
    )
    files = (
        checks.join(accepted_files.withColumn("accepted", F.lit(True)), "file_name", "left")
        .join(stored_later, "file_name", "left")
        .select(
            "file_name",
            "rows_read",
            F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
            "bad_value",
            "null_key",
            "repeated_key",
            (F.col("prestored_key") + F.coalesce(F.col("run_stored_key"), F.lit(0))).cast("bigint").alias("stored_key"),
        )
    )
    reasons = (
        files.where(~F.col("accepted"))
        .select(
            "file_name",
            F.explode(
                F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).cast("bigint").alias("offending_rows")) for r in REASONS])
            ).alias("r"),
        )
        .select("file_name", "r.reason", "r.offending_rows")
        .where(F.col("offending_rows") > 0)
    )
    return FileDecisions(files=files.select("file_name", "rows_read", "accepted"), reasons=reasons,
                         accepted_lines=accepted_lines)
