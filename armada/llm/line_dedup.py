"""Line dedup: drop lines that many documents share.

Lines are compared by key: white space stripped at both ends, A-Z lower-cased.
A key of at least ``min_chars`` characters found in at least ``min_documents``
documents loses all its lines except in the document with the largest id.

Only 128-bit line hashes and ids are shuffled to count documents.  A line may stand in
most documents, so its documents are counted by many tasks, and what they must drop
is found by a join that deals out the most common lines.  The lines to drop
then meet the texts in one join on the id.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from armada.operators.hot_keys import HOT_SHARE, spread_join
from armada.sources.tables import read_table
from armada.staging import staged

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_SPACE = " \t\n\x0b\x0c\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def line_hash(line: str, min_chars: int) -> bytes | None:
    """Hash of the line's key, or None if the key is too short to count."""
    key = line.strip(_SPACE)
    if len(key) < min_chars:
        return None
    return hashlib.blake2b(key.translate(_LOWER).encode("utf-8", "surrogatepass"), digest_size=16).digest()


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, lines): hashes of the lines that each document must drop."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                lines = {line_hash(x, min_chars) for x in text.as_py().split("\n")} - {None}
                if lines:
                    yield pa.RecordBatch.from_pydict({"line": pa.array(lines, pa.binary()), "doc_id": pa.array([doc_id] * len(lines), pa.int64())})

    held = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    held = staged(held.mapInArrow(hashes, "line binary, doc_id long"), "line-hashes")
    counted = held.distinct().groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    frequent = staged(counted.where(F.col("n") >= min_documents), "frequent-lines")
    hot = frequent.where(F.col("n") > held.agg(F.count("*")).scalar() * HOT_SHARE).select("line")
    dropped = spread_join(held, frequent.drop("n"), "line", hot).where("doc_id <> keeper")
    return dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, counts: tuple[str, str] = ("n_lines", "n_dropped")
) -> DataFrame:
    """``documents`` without repeated lines, plus the number of lines and of dropped ones.

    The remaining lines keep their order.  Null text is one empty line and stays
    null.  Rows without ``doc_id`` are neither counted nor changed; rows that
    share an id count as one document.  Other columns pass through; columns named
    like the two ``counts`` are replaced.
    """
    documents = documents.drop(*counts)
    schema = StructType([*documents.schema.fields, *(StructField(name, LongType()) for name in counts)])
    drops = repeated_lines(documents, min_chars, min_documents).withColumnsRenamed({"doc_id": "_id", "lines": "_lines"})
    at = documents.columns.index("text")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, gone = [], [], []
            for text, drop in zip(batch.column(at), batch.column(batch.num_columns - 1)):
                text = text.as_py()
                lines = (text or "").split("\n")
                kept = lines
                if drop.is_valid:
                    unwanted = set(drop.as_py())
                    kept = [x for x in lines if line_hash(x, min_chars) not in unwanted]
                texts.append(text if len(kept) == len(lines) else "\n".join(kept))
                before.append(len(lines))
                gone.append(len(lines) - len(kept))
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(gone, pa.int64())], names=schema.names)

    joined = documents.join(drops, documents["doc_id"] == drops["_id"], "left").drop("_id")
    return joined.mapInArrow(rebuild, schema)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, dropped lines and a digest of the remaining text per document."""
    done = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
