"""Embedding whitening: uncorrelated components of unit variance.

Identical vectors are grouped first.  The covariance is fitted on the distinct vectors, each
weighted by one or by the number of its copies; each distinct vector is whitened
once, and every row then takes the result of its group.

Vectors are whole numbers.  They are centred on the whole number next to the mean
before they are multiplied, so products stay small and their sums exact in any order,
however far the vectors lie from zero; what is left of the mean is taken off at the end.
A task returns one matrix of products, and Spark adds those up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.sources.tables import read_table
from armada.staging import staged

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: Components with a smaller share of the largest variance are rounding noise.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    n: int  # total weight of the vectors fitted on
    sums: list[int]  # their weighted sum per dimension
    variances: np.ndarray  # of the components, falling
    total_variance: float
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): vectors in whole steps of 1/SCALE, without null and non-finite ones."""
    finite = F.forall("embedding", lambda c: F.abs(F.coalesce(c.cast("double"), F.lit(float("nan")))) < float("inf"))
    step = lambda c: F.floor(c.cast("double") * SCALE) + OFFSET
    return vectors.where(finite).select("vec_id", F.transform("embedding", step).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def weighted_covariance(rows: DataFrame, column: str, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Covariance of a vector column, divided by the total weight, and mean minus ``centre``.

    ``rows`` has a ``weight``.  ``centre`` should be close to the mean.
    """
    size = len(centre) + 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            near = np.column_stack([np.ones(batch.num_rows), _matrix(batch[column]) - centre])
            total += (near * batch["weight"].to_numpy()[:, None]).T @ near
        yield pa.RecordBatch.from_pydict({"i": np.arange(size, dtype=np.int32), "row": pa.array(list(total), pa.list_(pa.float64()))})

    cells = rows.select(column, "weight").mapInArrow(products, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    total = np.zeros((size, size))
    for i, j, value in cells.groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = value
    if not total[0, 0]:
        return total[1:, 1:], total[0, 1:]
    shift = total[0, 1:] / total[0, 0]
    return total[1:, 1:] / total[0, 0] - np.outer(shift, shift), shift


def _key(x: str) -> Column:
    return F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"))


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False) -> tuple[DataFrame, Whitening]:
    """(vec_id, x, whitened) for every row of ``vectors`` (vec_id, x), and the fit.

    ``x`` is an array of whole numbers.  ``whitened`` holds up to ``components`` values,
    those of the largest variance first; components without variance are left out, so it is
    empty if all vectors are equal.  The largest entry of every axis is positive.
    Distinct vectors count once, or with ``weigh_copies`` as often as they occur.  Null or empty
    vectors, those with null entries and those of an unusual length are left out;
    repeated rows stay.  Other columns are ignored.
    """
    usable = vectors.where(F.forall("x", lambda c: c.isNotNull()) & (F.size("x") > 0)).select("vec_id", F.col("x").cast("array<long>").alias("x"))
    weight = F.count("*") if weigh_copies else F.first(F.lit(1).cast("long"))
    groups = staged(usable.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    length = groups.agg(F.mode(F.size("x"), True)).first()[0] or 0
    groups = groups.where(F.size("x") == length)
    sums = groups.select("weight", F.posexplode("x").alias("i", "value")).groupBy("i")
    totals = sums.agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("value")).alias("sum")).orderBy("i").collect()
    n, centre = totals[0].n if totals else 0, np.array([round(t.sum / t.n) for t in totals], dtype=np.int64)

    covariance, shift = weighted_covariance(groups, "x", centre)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    real = variances > LEAST_SHARE * variances.max(initial=0)
    variances, axes = variances[real], axes[:, real]
    if axes.size:
        axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    scaled = axes / np.sqrt(variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = (_matrix(batch["x"]) - centre) @ scaled - shift @ scaled
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(whitened), pa.list_(pa.float64()))], names=["x", "weight", "whitened"])

    done = staged(groups.mapInArrow(whiten, "x array<long>, weight long, whitened array<double>"), "whitened-vectors")
    check, _ = weighted_covariance(done, "whitened", np.zeros(len(variances)))
    error = float(np.abs(check - np.eye(len(variances))).max(initial=0)) if n else 0.0
    rows = usable.select("vec_id", _key("x").alias("_key")).join(done.select("x", "whitened", _key("x").alias("_key")), "_key").drop("_key")
    return rows, Whitening(n, [t.sum for t in totals], variances, float(np.trace(covariance)), error)


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every embedding, one row each, and how well they fit.

    ``deviation`` is the squared distance from the mean, times n squared; it is null
    where that exceeds a long.
    """
    rows, fit = whiten_vectors(whole_vectors(read_table(spark, folder, "embeddings")))
    sums = F.array(*(F.lit(s).cast("long") for s in fit.sums))
    from_mean = F.zip_with("x", sums, lambda x, s: x * F.lit(fit.n).cast("long") - s)
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(v / fit.total_variance)) for v in fit.variances)).cast("array<double>")
    return rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id",
        (F.col("_at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("_at")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
