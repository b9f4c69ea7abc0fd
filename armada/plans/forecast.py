"""Forecast of monthly unit sales per model, for ordering stock.

A forecast is the model's recent level times the season of the month.  The level is a mean of
its monthly units since its first sale in which a month counts less the older it is.  The
season is taken from all models together, because one model sells too few
vehicles in a month to show its own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.functions import month_of, strip_white_space
from armada.sources import Tables

#: What a month counts compared with the one after it.
FADING = 0.97
FORECAST_FROM = _dt.date(2026, 1, 1)
MONTHS = 10


def monthly_units(sales_raw: DataFrame) -> DataFrame:
    """(model, month, units): distinct vehicles per normalised model and month."""
    model = F.upper(strip_white_space("model")).alias("model")
    dated = sales_raw.where("invoice_date is not null").select(model, F.trunc("invoice_date", "month").alias("month"), "vin")
    return dated.groupBy("model", "month").agg(F.count_distinct("vin").alias("units"))


def forecast_model_sales(sales_raw: DataFrame, start: _dt.date = FORECAST_FROM, months: int = MONTHS) -> DataFrame:
    """Forecast and actual units of the ``months`` from ``start``, for every model sold before.

    The forecast uses only sales before ``start``; actual units are zero where none were sold.
    """
    units = monthly_units(sales_raw)
    past = units.where(F.col("month") < F.lit(start))
    age = F.months_between(F.lit(start), "month")
    # The weights of all months since the first sale, also of those without any, add up to this.
    weights = (1 - F.pow(F.lit(FADING), F.max(age))) / (1 - FADING)
    levels = past.groupBy("model").agg((F.sum(F.col("units") * F.pow(F.lit(FADING), age - 1)) / weights).alias("level"))

    totals = past.groupBy("month").agg(F.sum("units").alias("units"))
    usual = totals.agg(F.avg("units")).scalar()
    seasons = totals.groupBy(F.month("month").alias("season")).agg((F.avg("units") / usual).alias("factor"))

    ahead = F.explode(F.sequence(F.lit(start), F.add_months(F.lit(start), months - 1), F.expr("interval 1 month")))
    wanted = levels.select("model", "level", ahead.alias("month")).withColumn("season", F.month("month"))
    return wanted.join(seasons, "season", "left").join(units, ["model", "month"], "left").select(
        "model",
        month_of(F.col("month")).alias("periode"),
        (F.col("level") * F.coalesce("factor", F.lit(0.0))).alias("predicted_units"),
        F.coalesce("units", F.lit(0)).cast("long").alias("actual_units"),
    )


def forecast_model_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_model_sales(Tables(spark, folder).sales_raw)
