"""Near-duplicate embeddings by PCA-ordered tiled comparison.

Vectors of one label are linked when their cosine reaches a threshold.  All such
pairs are found:

* Exact copies collapse into one vector first.
* Directions are rotated to principal components.  Vectors that reach the
  threshold lie within ``reach`` of each other, so only vectors in the same or a
  neighbouring cell of the first two components can be linked.
* Cells are cut into tiles of bounded size, and pairs of tiles are compared as
  matrices: products over the leading components first, plus the product of the
  norms of what remains as an upper bound.  Only pairs whose bound reaches the
  threshold are computed in full, in double precision from the given values.

A task gives link counts and one chain of links per connected group, never the
pairs.  The rotation is fitted on a bounded sample; it affects speed, not results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.operators.components import components_of_links
from armada.sources.tables import read_table
from armada.staging import staged

THRESHOLD = 0.98
TILE_ROWS = 2_048
PCA_SAMPLE = 10_000
LEADING = 16


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, those with the largest spread first."""
    units = unit_rows(vectors)
    return np.linalg.eigh(np.cov(units, rowvar=False).reshape(units.shape[1], -1))[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in ``a`` and ``b`` (unit rows) of pairs that reach the threshold."""
    turned_a, turned_b = a @ axes, b @ axes
    rest_a, rest_b = (np.sqrt((x[:, LEADING:] ** 2).sum(axis=1)) for x in (turned_a, turned_b))
    bound = turned_a[:, :LEADING] @ turned_b[:, :LEADING].T + np.outer(rest_a, rest_b)
    rows, columns = np.nonzero(bound >= threshold - 1e-9)
    reached = np.zeros(len(rows), dtype=bool)
    for at in range(0, len(rows), 100_000):
        part = slice(at, at + 100_000)
        reached[part] = np.einsum("ij,ij->i", a[rows[part]], b[columns[part]]) >= threshold
    return rows[reached], columns[reached]


def _lowest_reachable(nodes: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For each node the smallest node it is connected with by the given links."""
    low = nodes.copy()
    while True:
        least = np.minimum(low[rows], low[columns])
        new = low.copy()
        np.minimum.at(new, rows, least)
        np.minimum.at(new, columns, least)
        if (new == low).all():
            return low
        low = new


def _cells(vectors: DataFrame, axes: np.ndarray, reach: float) -> DataFrame:
    """Add the cell of the first two principal components to every vector."""
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    cells = {}
    for name, axis in (("cx", axes[:, 0]), ("cy", axes[:, min(1, axes.shape[1] - 1)])):
        weights = F.array(*(F.lit(float(w)) for w in axis))
        product = F.aggregate(F.zip_with("embedding", weights, lambda x, w: x.cast("double") * w), F.lit(0.0), lambda s, x: s + x)
        cells[name] = F.floor(product / norm / F.lit(reach)).cast("int")
    return vectors.withColumns(cells)


def _compare(vectors: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """(id, links, low): partners per tile pair, and a node to be connected with."""
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6
    placed = staged(_cells(vectors, axes, reach), "vector-cells")
    tiles = placed.groupBy("label", "cx", "cy").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    steps = F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))))
    left = tiles.withColumn("step", F.explode(steps)).select(
        "label", "cx", "cy", "tiles", (F.col("cx") + F.col("step.x")).alias("dx"), (F.col("cy") + F.col("step.y")).alias("dy")
    )
    right = tiles.select("label", F.col("cx").alias("dx"), F.col("cy").alias("dy"), F.col("tiles").alias("others"))
    jobs = left.join(right, ["label", "dx", "dy"]).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    jobs = jobs.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    same_cell = (F.col("cx") == F.col("dx")) & (F.col("cy") == F.col("dy"))
    jobs = jobs.where(~same_cell | (F.col("i") <= F.col("j"))).withColumn("job", F.struct("label", "cx", "cy", "i", "dx", "dy", "j"))
    itself = same_cell & (F.col("i") == F.col("j"))
    sides = F.array(
        F.struct(F.col("cx"), F.col("cy"), F.col("i").alias("tile"), F.lit(0).alias("side")),
        F.when(~itself, F.struct(F.col("dx").alias("cx"), F.col("dy").alias("cy"), F.col("j").alias("tile"), F.lit(1).alias("side"))),
    )
    sent = jobs.select("label", "job", F.explode(F.filter(sides, lambda s: s.isNotNull())).alias("s")).select("label", "job", "s.*")
    spread = placed.join(tiles, ["label", "cx", "cy"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    work = spread.join(sent, ["label", "cx", "cy", "tile"]).select("job", "side", "id", "copies", "embedding")

    def compare(rows: pa.Table) -> pa.Table:
        side = rows["side"].to_numpy()
        order = np.argsort(side, kind="stable")
        ids, copies = rows["id"].to_numpy()[order], rows["copies"].to_numpy()[order]
        flat = rows["embedding"].combine_chunks()
        units = unit_rows(flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)[order])
        first = int((side == 0).sum())
        if first == len(ids):
            a, b = linked_pairs(units, units, axes, threshold)
            a, b = a[a < b], b[a < b]
        else:
            a, b = linked_pairs(units[:first], units[first:], axes, threshold)
            b = b + first
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        low = _lowest_reachable(ids, a, b)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found].astype(np.int64), "low": low[found]})

    return work.groupBy("job").applyInArrow(compare, "id long, links long, low long")


def link_embeddings(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links, component and whether it is kept for every row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Rows are compared only within one label and length.  Null or zero
    vectors, those with null or non-finite components and rows without label or
    id link with nothing.  Rows that share an id count as one vector.
    """
    number = lambda x: F.coalesce(x.cast("double"), F.lit(float("nan")))
    usable = F.forall("embedding", lambda x: F.abs(number(x)) < float("inf")) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        "vec_id",
        "label",
        "embedding",
        F.coalesce(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)).alias("usable"),
        F.xxhash64("label", "embedding").alias("key"),
        F.xxhash64(F.lit(1), "label", "embedding").alias("key2"),
    )
    copies = rows.where("usable").groupBy("key", "key2").agg(
        F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"), F.first("embedding").alias("embedding"), F.first("label").alias("label")
    )
    copies = staged(copies, "vectors")
    links = None
    for (length,) in copies.select(F.size("embedding")).distinct().collect():
        alike = copies.where(F.size("embedding") == length)
        sample = alike.orderBy(F.xxhash64("id")).limit(PCA_SAMPLE).select("embedding").collect()
        axes = principal_axes(np.array([r.embedding for r in sample])) if len(sample) > 1 else np.eye(length)
        found = _compare(alike.select("id", "copies", "embedding", "label"), axes, threshold)
        links = found if links is None else links.union(found)
    plain = rows.select("vec_id", "usable", "key", "key2")
    if links is None:
        return plain.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = staged(links, "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = components_of_links(links, "id", "low").withColumnRenamed("node", "id")
    known = copies.select("key", "key2", "id", "copies").join(counts, "id", "left").join(components, "id", "left")
    joined = plain.join(known, (plain["key"] == known["key"]) & (plain["key2"] == known["key2"]) & plain["usable"], "left")
    component = F.coalesce("component", "id", "vec_id")
    return joined.select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return link_embeddings(read_table(spark, folder, "embeddings"))
