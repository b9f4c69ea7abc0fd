"""N-gram Jaccard join: a grouped prefix join on five-word shingles.

Two texts are linked when their shingle sets share at least ``PERCENT`` of their
union.  All shingles are put in one global order, rare ones first.  Linked sets
then share a shingle among the first few of each (the prefix), so:

1. Shingles are counted, and texts keep only the prefix shingles that others hold.
2. Texts with the same prefix and size form one group; groups that share a prefix
   shingle are candidates, unless their sizes or the shingle's positions rule a
   link out.
3. Groups expand to their distinct sets, and set pairs are verified exactly.

Groups of thousands of near copies would give millions of pairs.  So each set is
first verified against one pivot that shares its shingles, and components are
built.  Afterwards only pairs from different components are left to verify, which
loses no connection.

Sets are compared by 64-bit hashes.  Which shingles count as rare affects the
speed only: the tables of known counts have a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.llm.shingles import mix, shingle_sets
from armada.operators.components import components_of_links
from armada.sources.tables import read_table
from armada.staging import staged

PERCENT = 80
WORDS = 5
#: Shingles below this hash are counted: prefixes rarely need more.
COUNTED = np.uint64(2**64 // 3)
#: Bits of the filter of shingles that occur more than once.
FILTER_BITS = 1 << 26
MAX_FREQUENT = 1 << 17
#: Longs of the parity bits that bound how much two sets differ.
PARITY = 16


def _count_shingles(documents: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A bit filter of repeated shingles, and the most frequent ones, sorted."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in shingle_sets(batch["text"].to_pylist(), words):
                low = found[: np.searchsorted(found, COUNTED)]
                if len(low):
                    yield pa.RecordBatch.from_arrays([pa.array(low.view(np.int64))], names=["shingle"])

    counts = documents.select("text").mapInArrow(_rebatched(counted), "shingle long").groupBy("shingle").count()
    repeated = staged(counts.where("count > 1"), "shingle-counts")
    words_of_filter = repeated.groupBy(F.expr(f"shiftright(shingle & {FILTER_BITS - 1}, 6)").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shingle & 63 as int))")).alias("bits")
    )
    table = words_of_filter.toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    least, total = 2, 0
    for magnitude, n in sorted(repeated.groupBy(F.floor(F.log2("count")).alias("m")).count().collect(), reverse=True):
        total += n
        if total > MAX_FREQUENT:
            least = 2 ** (magnitude + 1)
            break
    frequent = repeated.where(F.col("count") >= max(4, least)).select("shingle").toArrow()["shingle"].to_numpy()
    return bits, np.sort(frequent.view(np.uint64))


def _rebatched(function, rows: int = 200_000):
    """Join the small batches that ``function`` yields to larger ones."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in function(batches):
            held.append(batch)
            size += batch.num_rows
            if size >= rows:
                yield pa.concat_batches(held)
                held, size = [], 0
        if held:
            yield pa.concat_batches(held)

    return joined


def _total(values: np.ndarray, salt: int) -> int:
    """Order-free 64-bit hash of a set of hashes."""
    return int(mix(np.array([mix(values ^ np.uint64(salt)).sum(dtype=np.uint64)]))[0].view(np.int64))


def prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _described(documents: DataFrame, filter_bits: np.ndarray, frequent: np.ndarray, percent: int, words: int) -> DataFrame:
    """Per row: set size, hash of the set and, if others hold any of its prefix
    shingles, the group key, those shingles with positions, parity bits and set."""
    schema = "doc_id long, n long, same long, prefix long, shingles array<long>, places array<int>, parity array<long>, members binary"

    def describe(found: np.ndarray) -> tuple:
        n = len(found)
        if not n:
            return 0, None, None, None, None, None, None
        same, length = _total(found, n), prefix_length(n, percent)
        low = found[: np.searchsorted(found, COUNTED)]
        slot = low & np.uint64(FILTER_BITS - 1)
        alone = np.zeros(n, dtype=bool)
        alone[: len(low)] = (filter_bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 0
        if alone.sum() >= length:
            return n, same, None, None, None, None, None
        rank = np.where(alone, 0, 1)
        if len(frequent):
            rank[frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] == found] = 2
        first = np.argsort(rank, kind="stable")[:length]
        shared = np.flatnonzero(rank[first] > 0)
        parity = np.packbits((np.bincount((found >> np.uint64(7)) % np.uint64(64 * PARITY), minlength=64 * PARITY) & 1).astype(np.uint8)).view(np.int64)
        return n, same, _total(found[first], n + 1), found[first][shared].view(np.int64), shared.astype(np.int32), parity, found.tobytes()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                with np.errstate(over="ignore"):
                    rows = [describe(found) for found in shingle_sets(part["text"].to_pylist(), words)]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary())
                arrays = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *arrays], names=["doc_id", "n", "same", "prefix", "shingles", "places", "parity", "members"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(described, schema)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parity bits allow a link: each parity bit that differs
    takes a shingle that only one set has."""
    size = F.col(f"{a}.n") + F.col(f"{b}.n")
    differing = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY)), F.lit(0))
    near = F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * percent
    return near & (differing * (100 + percent) <= size * (100 - percent))


def _positions_allow(a: str, b: str, percent: int) -> Column:
    """Whether enough shingles follow if this one is the first in common."""
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return rest * (100 + percent) >= (F.col(f"{a}.n") + F.col(f"{b}.n")) * percent


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set hashes that reach the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(sets.select(F.col("same").alias("a"), F.col("members").alias("x")), "a")
    both = both.join(sets.select(F.col("same").alias("b"), F.col("members").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Verified pairs of set hashes that connect all linked sets."""
    sets = staged(rows.where("prefix is not null").dropDuplicates(["same"]).drop("doc_id"), "shingle-sets")
    sets = sets.withColumn("group", F.xxhash64("prefix", "n"))
    groups = sets.groupBy("group").agg(
        F.min("same").alias("same"), F.count("*").alias("sets"), F.min_by(F.struct("n", "shingles", "places", "parity"), "same").alias("_")
    )
    groups = groups.select("group", "same", "sets", "_.*")
    held = groups.select(
        "group", "same", "n", F.size("shingles").alias("weight"), F.posexplode("shingles").alias("at", "shingle"), "places"
    ).withColumn("place", F.col("places")[F.col("at")]).drop("places", "at")
    pivots = held.groupBy("shingle").agg(F.count("*").alias("groups"), F.max(F.struct("weight", "same", "group")).alias("pivot"))
    held = staged(held.join(pivots.where("groups > 1").select("shingle", "pivot"), "shingle"), "shared-shingles")

    # One pivot for every set: the one that differs least by parity bits.
    towards = held.where(F.col("group") != F.col("pivot.group")).select("group", F.col("pivot.same").alias("b")).distinct()
    towards = towards.union(groups.where("sets > 1").select("group", F.col("same").alias("b")))
    marks = sets.select("same", "group", "n", "parity")
    tried = marks.alias("s").join(towards.alias("t"), "group").join(marks.alias("p"), F.col("p.same") == F.col("t.b"))
    tried = tried.where((F.col("s.same") != F.col("p.same")) & _may_link("s", "p", percent))
    differing = sum((F.bit_count(F.col("s.parity")[i].bitwiseXOR(F.col("p.parity")[i])) for i in range(PARITY)), F.lit(0))
    nearest = tried.groupBy(F.col("s.same").alias("a")).agg(F.min_by("p.same", F.struct(differing, F.col("p.same"))).alias("b"))
    links = staged(_verified(nearest, sets, percent), "pivot-links")

    # What is left: pairs of groups that aren't in one component yet.
    components = components_of_links(links).withColumnRenamed("node", "same")
    placed = staged(marks.join(components, "same", "left").withColumn("component", F.coalesce("component", "same")), "placed-sets")
    whole = placed.groupBy("group").agg(F.min("component").alias("component"), (F.min("component") != F.max("component")).alias("mixed"), F.count("*").alias("sets"), F.min("n").alias("size"))
    open_ = held.join(whole.drop("size"), "group").join(placed.select("same", "parity", F.col("component").alias("_")).drop("_"), "same")
    home = placed.select(F.col("same").alias("_pivot"), F.col("component").alias("home"))
    open_ = staged(open_.join(home, F.col("pivot.same") == F.col("_pivot")).withColumn("away", F.col("mixed") | (F.col("component") != F.col("home"))).drop("_pivot", "pivot"), "open-groups")
    unsettled = open_.where("away").select("shingle").distinct()
    pairs = open_.where("away").alias("a").join(open_.join(unsettled, "shingle", "left_semi").alias("b"), "shingle").where(
        (F.col("a.mixed") | F.col("b.mixed") | (F.col("a.component") != F.col("b.component")))
        & ((F.col("a.group") < F.col("b.group")) | ~F.col("b.away"))
        & _positions_allow("a", "b", percent)
        & (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent)
        & ((F.col("a.sets") > 1) | (F.col("b.sets") > 1) | _may_link("a", "b", percent))
    )
    pairs = pairs.select(F.col("a.group").alias("g"), F.col("b.group").alias("h")).distinct()
    # A mixed group is also paired with itself, whatever other groups hold.  Sets of
    # one size that differ share at most all shingles but one.
    itself = whole.where(F.col("mixed") & ((F.col("size") - 1) * 100 >= (F.col("size") + 1) * percent))
    pairs = pairs.union(itself.select("group", "group"))
    expanded = pairs.join(placed.alias("a"), F.col("a.group") == F.col("g")).join(placed.alias("b"), F.col("b.group") == F.col("h"))
    expanded = expanded.where((F.col("a.component") != F.col("b.component")) & _may_link("a", "b", percent))
    rest = expanded.select(F.least("a.same", "b.same").alias("a"), F.greatest("a.same", "b.same").alias("b")).distinct()
    return links.union(_verified(rest, sets, percent))


def near_duplicates(documents: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Texts with fewer than ``words`` words have their whole word
    sequence as one shingle; null texts and texts without words link with
    nothing.  Equal sets are always linked.  Rows without an id take part; they
    get the smallest id of their component, if it has one.
    """
    filter_bits, frequent = _count_shingles(documents, words)
    rows = staged(_described(documents, filter_bits, frequent, percent, words), "shingled-documents")
    components = components_of_links(_links(rows, percent)).withColumnRenamed("node", "same")
    lowest = rows.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("low")).join(components, "same", "left")
    lowest = lowest.withColumn("component", F.coalesce("component", "same"))
    ids = lowest.groupBy("component").agg(F.min("low").alias("component_id"))
    named = lowest.join(ids, "component").select("same", "component_id")
    joined = rows.select("doc_id", "n", "same").join(named, "same", "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
