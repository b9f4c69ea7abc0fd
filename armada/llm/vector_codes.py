"""Vector code compression: a few bytes for every vector, by cover-tree Lloyd.

Vectors become whole numbers and are cut into equal parts.  Each part position has a
codebook; a vector's code is the number of the nearest entry for every part.

The codebooks are fitted on all vectors.  Each block of vectors is arranged once as one
cover tree per part: a node holds the points within its radius of its centre, and
the children of a node lie within half that radius of theirs.  In every round a
subtree whose centre is nearer to one entry than to any other by more than twice its radius
goes to that entry as a whole, and cumulative sums give its total.  Other nodes
are opened, down to leaves whose points are compared one by one.  All distances are
squares of whole numbers, so results do not depend on how rows are spread over tasks.

The trees are written to the shared folder once; a round returns one total for
each codebook entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armada.sources.tables import read_table
from armada.staging import staged

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_ROWS = 1024
LEAF_POINTS = 8
#: Squared distances of larger numbers might not be exact in double precision.
LARGEST = 2**20


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one span after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact for whole numbers up to LARGEST and up to 2,048 components."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


@dataclass
class CoverTree:
    """Points in tree order, and nodes that each hold the points from ``start`` to ``end``.

    The first point of a node is its centre.  ``nodes`` has the columns start,
    end, first child and number of children.
    """

    places: np.ndarray  # the row of every point in its block
    points: np.ndarray
    nodes: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        away = np.sqrt(squared_distances(points, points))
        places, nodes, radii = np.arange(len(points)), [[0, len(points), 0, 0]], [away[0].max()]
        for number, node in enumerate(nodes):  # grows while it is read
            start, end = node[:2]
            reach = radii[number] / 2
            if end - start <= LEAF_POINTS or reach == 0:
                continue
            node[2], left = len(nodes), places[start:end].copy()
            while len(left):
                near = away[left[0], left] <= reach
                end = start + int(near.sum())
                places[start:end] = left[near]
                nodes.append([start, end, 0, 0])
                radii.append(away[left[0], left[near]].max())
                start, left = end, left[~near]
            node[3] = len(nodes) - node[2]
        return cls(places, points[places], np.array(nodes), np.array(radii))

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, entry) of runs of points whose nearest entry is the same.

        Of entries at one distance the first counts.
        """
        found, open_nodes = [], np.zeros(1, dtype=np.int64)
        while len(open_nodes):
            start, end, child, children = self.nodes[open_nodes].T
            away = np.sqrt(squared_distances(self.points[start], entries))
            nearest = away.argmin(axis=1)
            closest = away[np.arange(len(away)), nearest]
            away[np.arange(len(away)), nearest] = np.inf
            sure = away.min(axis=1) - closest > 2 * self.radii[open_nodes] + 1e-6
            found.append((start[sure], end[sure], nearest[sure]))
            single = spans(start[~sure & (children == 0)], end[~sure & (children == 0)])
            found.append((single, single + 1, squared_distances(self.points[single], entries).argmin(axis=1)))
            open_nodes = spans(child[~sure], (child + children)[~sure])
        return tuple(np.concatenate(x) for x in zip(*found))


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors as trees: one row a block, one tree a part."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(at, BLOCK_ROWS)
            numbers = block["numbers"].flatten().to_numpy().reshape(len(block), PARTS, -1).astype(np.float64)
            trees = [CoverTree.of(numbers[:, part]) for part in range(PARTS)]
            columns = {
                "places": (np.concatenate([t.places for t in trees]), pa.int32()),
                "points": (np.concatenate([t.points.ravel() for t in trees]), pa.int32()),
                "sizes": (np.array([len(t.nodes) for t in trees]), pa.int32()),
                "nodes": (np.concatenate([t.nodes.ravel() for t in trees]), pa.int32()),
                "radii": (np.concatenate([t.radii for t in trees]), pa.float64()),
            }
            row = {name: pa.array([values]).cast(pa.list_(kind)) for name, (values, kind) in columns.items()}
            for name in ("vec_id", "label"):
                row[name] = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), pa.concat_arrays([block[name]]))
            yield pa.RecordBatch.from_pydict(row)


def _trees(block: dict[str, pa.Scalar]) -> list[CoverTree]:
    places, points, sizes, nodes, radii = (block[x].values.to_numpy() for x in ("places", "points", "sizes", "nodes", "radii"))
    places = places.reshape(PARTS, -1)
    points = points.reshape(*places.shape, -1).astype(np.float64)
    ends = np.cumsum(sizes)
    return [CoverTree(places[p], points[p], nodes.reshape(-1, 4)[e - n : e].astype(np.int64), radii[e - n : e]) for p, (e, n) in enumerate(zip(ends, sizes))]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i] for name in batch.schema.names}


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One Lloyd round: every entry becomes the mean of its parts, rounded down."""
    width = codebooks.shape[2]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(codebooks.shape[:2], dtype=np.int64), np.zeros(codebooks.shape, dtype=np.int64)
        for block in _blocks(batches):
            for part, tree in enumerate(_trees(block)):
                start, end, entry = tree.nearest(codebooks[part])
                running = np.zeros((len(tree.points) + 1, width), dtype=np.int64)
                np.cumsum(tree.points.astype(np.int64), axis=0, out=running[1:])
                np.add.at(sums[part], entry, running[end] - running[start])
                np.add.at(counts[part], entry, end - start)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": counts[part, entry], "total": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))}
        )

    found = blocks.mapInArrow(totals, "part int, entry int, n long, total array<long>").groupBy("part", "entry")
    moved = codebooks.copy()
    for part, entry, n, *total in found.agg(F.sum("n"), *(F.sum(F.col("total")[i]) for i in range(width))).collect():
        moved[part, entry] = [x // n for x in total]
    return moved


def _codes(blocks: DataFrame, codebooks: np.ndarray, vectors: DataFrame) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            ids = block["vec_id"].values
            codes, error = np.empty((len(ids), PARTS), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
            for part, tree in enumerate(_trees(block)):
                start, end, entry = tree.nearest(codebooks[part])
                order = np.argsort(start)
                entry = np.repeat(entry[order], (end - start)[order])
                codes[tree.places, part] = entry
                error[tree.places] += ((tree.points - codebooks[part][entry]) ** 2).sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "label": block["label"].values, "code": [c.tobytes() for c in codes], "error": error})

    kept = [vectors.schema["vec_id"], vectors.schema["label"]]
    return blocks.mapInArrow(encode, T.StructType([*kept, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]))


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every usable vector, and the codebooks.

    ``code`` has one byte for each of the PARTS parts: the number of the nearest entry in
    that part's codebook; ``error`` is the squared distance to those entries.  Components
    are multiplied by SCALE and rounded down first.  The codebooks
    (part, entry, component) start from the vectors with the smallest ids; ties go by
    the vector, and vectors without id come last.

    Left out are vectors that are null, hold null or non-finite components, or differ in
    length from the first one.  Repeated rows count each.  Other columns are ignored.
    Without any vector the codebooks are empty.  A length that can't be cut into
    equal parts is an error, and so are components too large to be compared exactly.
    """
    finite = F.forall("embedding", lambda x: F.abs(F.coalesce(x.cast("double"), F.lit(float("nan")))) < float("inf"))
    too_large = F.raise_error(F.lit("component too large for exact distances"))
    number = lambda x: F.when(F.abs(x) * SCALE <= LARGEST, F.floor(x.cast("double") * SCALE)).otherwise(too_large)
    usable = vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", "label", F.transform("embedding", number).alias("numbers"))
    first = [r.numbers for r in usable.orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(ENTRIES).collect()]
    length = len(first[0]) if first else PARTS
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    codebooks = np.array([x for x in first if len(x) == length], dtype=np.float64).reshape(-1, PARTS, length // PARTS).transpose(1, 0, 2)
    ids, labels = (vectors.schema[x].dataType.simpleString() for x in ("vec_id", "label"))
    schema = "places array<int>, points array<int>, sizes array<int>, nodes array<int>, radii array<double>"
    blocks = usable.where(F.size("numbers") == length).mapInArrow(_plant, f"{schema}, vec_id array<{ids}>, label array<{labels}>")
    blocks = staged(blocks, "vector-trees")
    for _ in range(ROUNDS if first else 0):
        codebooks = _next_codebooks(blocks, codebooks)
    return _codes(blocks, codebooks, vectors), codebooks


def vector_codes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error of its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = staged(codes, "vector-codes")
    entries = F.lit(",".join(str(int(x)) for x in codebooks.ravel()))
    per_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(entries, 256).alias("codebooks_sha256")
    )
