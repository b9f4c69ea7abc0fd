"""Next-year service priority per vehicle.

A vehicle's label for a year is its priority band (LOW below 5 tickets, MED
5 to 10, HIGH above 10).  Features for target year Y are the banded ticket
counts of the four years before Y.  The model is a conditional-mode table
learned with Spark aggregations: for every feature combination seen in
training, the most frequent next-year label.  Unseen combinations fall
back to last year's label.

Training uses targets up to Y-1 only.  Before predicting, the table is
validated on target Y-1 against the "same as last year" rule (trained on
targets up to Y-2); the rule that is more accurate there is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armada.functions import service_priority
from armada.sources import Tables

HISTORY_YEARS = 4
# Ticket-count buckets used as features (inclusive upper bounds).
COUNT_BUCKETS = (0, 1, 2, 4, 7, 10, 15)


def _bucket(c: Column) -> Column:
    expr = None
    for i, upper in enumerate(COUNT_BUCKETS):
        expr = F.when(c <= upper, i) if expr is None else expr.when(c <= upper, i)
    return expr.otherwise(len(COUNT_BUCKETS))


def yearly_counts(after_sales_raw: DataFrame) -> DataFrame:
    """Tickets per (vin, year), repeats included."""
    return (
        after_sales_raw.where(F.col("service_date").isNotNull())
        .groupBy("vin", F.year("service_date").alias("year"))
        .agg(F.count("*").alias("n"))
    )


def features(counts: DataFrame, targets: list[int]) -> DataFrame:
    """(vin, target, f1..f4, last_label) for vins with a ticket in the four
    years before the target.  Built by fanning each (vin, year) row out to
    the targets it informs, then one aggregation - no cross join."""
    lags = F.array(*[F.lit(i) for i in range(1, HISTORY_YEARS + 1)])
    fanned = (
        counts.where(F.col("year") >= min(targets) - HISTORY_YEARS)
        .select("vin", "year", "n", F.explode(lags).alias("lag"))
        .withColumn("target", F.col("year") + F.col("lag"))
        .where(F.col("target").isin(targets))
    )
    agg = fanned.groupBy("vin", "target").agg(
        *[F.sum(F.when(F.col("lag") == i, F.col("n")).otherwise(0)).alias(f"c{i}") for i in range(1, HISTORY_YEARS + 1)]
    )
    return agg.select(
        "vin",
        "target",
        *[_bucket(F.col(f"c{i}")).alias(f"f{i}") for i in range(1, HISTORY_YEARS + 1)],
        service_priority(F.col("c1")).alias("last_label"),
    )


def with_actual(feats: DataFrame, counts: DataFrame) -> DataFrame:
    actual = counts.select("vin", F.col("year").alias("target"), "n")
    return feats.join(actual, ["vin", "target"], "left").withColumn(
        "actual", service_priority(F.coalesce(F.col("n"), F.lit(0)))
    ).drop("n")


FEATURES = [f"f{i}" for i in range(1, HISTORY_YEARS + 1)]


def fit_mode_table(train: DataFrame) -> DataFrame:
    """Most frequent label per feature combination (ties to the label name)."""
    per_label = train.groupBy(*FEATURES, "actual").agg(F.count("*").alias("n"))
    w = Window.partitionBy(*FEATURES).orderBy(F.col("n").desc(), F.col("actual").asc())
    return per_label.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        *FEATURES, F.col("actual").alias("mode_label")
    )


def apply_mode_table(feats: DataFrame, table: DataFrame) -> DataFrame:
    return feats.join(table, FEATURES, "left").withColumn(
        "predicted", F.coalesce(F.col("mode_label"), F.col("last_label"))
    )


def predict_priority(after_sales_raw: DataFrame, target_year: int = 2026) -> DataFrame:
    counts = yearly_counts(after_sales_raw).checkpoint()
    first_year = counts.agg(F.min("year")).first()[0]
    if first_year is None:
        return counts.sparkSession.createDataFrame([], "vin string, predicted string, actual string")
    train_targets = list(range(first_year + 1, target_year))
    labelled = with_actual(features(counts, train_targets + [target_year]), counts).checkpoint()

    # Validate: learn on targets < Y-1, score Y-1 against the last-year rule.
    valid_year = target_year - 1
    use_table = False
    early = labelled.where(F.col("target") < valid_year)
    if not early.isEmpty():
        scored = apply_mode_table(labelled.where(F.col("target") == valid_year), fit_mode_table(early))
        acc = scored.agg(
            F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("table"),
            F.avg((F.col("last_label") == F.col("actual")).cast("double")).alias("last"),
        ).first()
        use_table = acc["table"] is not None and acc["table"] > acc["last"]

    target = labelled.where(F.col("target") == target_year)
    if use_table:
        predicted = apply_mode_table(target, fit_mode_table(labelled.where(F.col("target") < target_year)))
    else:
        predicted = target.withColumn("predicted", F.col("last_label"))
    return predicted.select("vin", "predicted", "actual")


def predict_next_year_priority_job(spark: SparkSession, folder: str) -> DataFrame:
    return predict_priority(Tables(spark, folder).after_sales_raw)
