"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but at most
``max_epochs`` times its own words; what capped sources leave over is shared
out by weight among the rest until no target is above its cap.  A source whose
target is 1.7 times its size is taken once whole, and 0.7 of its words once more:
documents in a seeded random order up to the point where the words are reached.

The order is a hash of seed, id and text, so reruns agree.  The cut point is
found from word sums over 1,024 slices of the hash range and the documents of
one slice, never by sorting a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armada.staging import staged
from armada.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SEED = 17


def word_count(text: Column) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def measured(documents: DataFrame, seed: int = SEED, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``_size`` in words and the document's place in the random order."""
    return documents.withColumns(
        {"_size": word_count(F.col(text)), "_draw": F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))}
    ).withColumn("_slice", F.shiftrightunsigned("_draw", 54))


def _fill_level(sources: DataFrame, max_epochs: int) -> float:
    """Words per unit of weight of the sources that stay below their cap."""
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    capped = F.col("source_size") * max_epochs / F.col("weight")
    level = 0.0
    while True:
        left = sources.agg(
            F.sum(F.when(capped <= level, F.col("source_size") * max_epochs)), F.sum(F.when(capped > level, F.col("weight")))
        ).first()
        if not left[1]:
            return level
        higher = (total - (left[0] or 0)) / left[1]
        if higher <= level or math.isclose(higher, level, rel_tol=1e-12):
            return level
        level = higher


def plan_mixture(documents: DataFrame, weights: DataFrame, source: str = "source", max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: size, target, whole repetitions and the cut point.

    ``documents`` comes from ``measured``; ``weights`` has the source and a
    positive ``weight``, null being a source too.  Sources without a weight are
    left out of the mix.
    """
    sizes = documents.groupBy(source, "_slice").agg(F.sum("_size").alias("_words"))
    slices = staged(sizes, "mixture-slices")
    sources = slices.groupBy(source).agg(F.sum("_words").alias("source_size")).alias("s")
    sources = sources.join(weights.alias("w"), F.col(f"s.{source}").eqNullSafe(F.col(f"w.{source}"))).select(f"s.{source}", "source_size", "weight")
    sources = staged(sources, "mixture-sources")
    level = _fill_level(sources, max_epochs)
    plan = sources.withColumn("target", F.least(F.col("weight") * F.lit(level), F.col("source_size") * F.lit(float(max_epochs))))
    plan = plan.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("_rest", F.col("target") - F.col("whole") * F.col("source_size")).drop("weight")

    upto = Window.partitionBy(source).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.withColumn("_before", F.coalesce(F.sum("_words").over(upto), F.lit(0)))
    cut_slice = (
        plan.alias("p")
        .join(before.alias("b"), F.col(f"p.{source}").eqNullSafe(F.col(f"b.{source}")))
        .where("_rest > 0 and _before < _rest and _before + _words >= _rest")
        .select(F.col(f"p.{source}").alias("_source"), "_slice", "_before", "_rest")
    )
    cut_slice = staged(cut_slice, "mixture-cuts")
    inside = documents.join(
        cut_slice.alias("c"), documents[source].eqNullSafe(F.col("_source")) & (documents["_slice"] == F.col("c._slice"))
    ).select("_source", "_draw", "_size", "_before", "_rest")
    upto = Window.partitionBy("_source").orderBy("_draw").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_before") + F.coalesce(F.sum("_size").over(upto), F.lit(0)) + F.col("_size") / 2
    cuts = inside.withColumn("_middle", middle).where("_middle <= _rest").groupBy("_source").agg(F.max("_draw").alias("cut_draw"))
    cuts = cut_slice.select(F.col("_source"), F.col("_slice").alias("cut_slice")).alias("k").join(
        cuts.alias("d"), F.col("k._source").eqNullSafe(F.col("d._source")), "left"
    ).select("k._source", "cut_slice", "cut_draw")
    cut_plan = plan.join(cuts, plan[source].eqNullSafe(cuts["_source"]), "left").drop("_source", "_rest")
    return staged(cut_plan, "mixture-plan")


def with_repetitions(documents: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``repetitions`` to measured documents.

    Documents of a source outside the plan get zero repetitions.
    """
    plan = plan.withColumnRenamed(source, "_planned")
    extra = (F.col("_slice") < F.col("cut_slice")) | ((F.col("_slice") == F.col("cut_slice")) & (F.col("_draw") <= F.col("cut_draw")))
    repetitions = F.coalesce("whole", F.lit(0)) + F.coalesce(extra, F.lit(False)).cast("int")
    joined = documents.join(plan, documents[source].eqNullSafe(plan["_planned"]), "left")
    return joined.withColumn("repetitions", repetitions.cast("int")).drop("_planned", "whole", "cut_slice", "cut_draw")


def cycled_weights(documents: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), source: str = "source") -> DataFrame:
    """Weights for all sources: the cycle, repeated over the sorted names.

    Sorts one row per source; null comes last.
    """
    names = documents.select(source).distinct()
    rank = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return names.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (rank - 1) % len(cycle) + 1))


def mix_documents(documents: DataFrame, weights: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """The mix itself: every row of ``documents`` as often as it is taken.

    Columns stay as they are.  Without ``weights`` the cycled ones hold.
    """
    sized = measured(documents.select(F.struct("*").alias("_row"), "doc_id", "text", "source"), seed)
    narrow = staged(sized.select("source", "_size", "_draw", "_slice"), "mixture-documents")
    plan = plan_mixture(narrow, weights if weights is not None else cycled_weights(narrow))
    taken = with_repetitions(sized, plan.drop("source_size", "target")).where("repetitions > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "repetitions"))).select("_row.*")


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's target."""
    documents = measured(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    sized = staged(documents.drop("text"), "mixture-documents")
    mixed = with_repetitions(sized, plan_mixture(sized, cycled_weights(sized)))
    return mixed.select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.col("repetitions")).alias("taken"), "source", "repetitions"
    )
