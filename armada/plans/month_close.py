"""How monthly sales changed after the books were closed.

Finance reports a month as it stood when the next one began.  Sales entered later and
corrections of earlier rows restate it.  A vehicle's rows are put in the order in which they
replaced each other; each row then knows until when it was current, and so whether
it counted when its month was closed.  No month is computed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armada.functions import month_of
from armada.plans.cleaning import SALES_ORDER, split_sales
from armada.sources import Tables


def month_close_restatements(sales_raw: DataFrame) -> DataFrame:
    """Units and revenue per month at its close and now, and what changed.

    A vehicle belongs to the month of its current row.  Months without any vehicle in
    either state are left out.
    """
    rows = split_sales(sales_raw)[0].distinct()
    replaced = F.lead("created_at").over(Window.partitionBy("vin").orderBy(*SALES_ORDER))
    closing = F.add_months(F.trunc("invoice_date", "month"), 1).cast("timestamp_ntz")
    at_close = (F.col("created_at") < closing) & (F.col("replaced").isNull() | (F.col("replaced") >= closing))
    states = rows.withColumn("replaced", replaced).select(
        month_of(F.col("invoice_date")).alias("periode"),
        "vin",
        F.when(at_close, F.col("price")).alias("closed"),
        F.when(F.col("replaced").isNull(), F.col("price")).alias("final"),
    )
    vehicles = states.where("closed is not null or final is not null").groupBy("periode", "vin").agg(F.max("closed").alias("closed"), F.max("final").alias("final"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return vehicles.groupBy("periode").agg(
        F.count("closed").alias("closed_units"),
        total("closed").alias("closed_revenue"),
        F.count("final").alias("final_units"),
        total("final").alias("final_revenue"),
        F.count_if(F.col("closed").isNull()).alias("added_units"),
        F.count_if(F.col("final").isNull()).alias("removed_units"),
        F.count_if(F.col("closed") != F.col("final")).alias("repriced_units"),
    )


def month_close_restatements_job(spark: SparkSession, folder: str) -> DataFrame:
    return month_close_restatements(Tables(spark, folder).sales_raw)


# -- reference SQL (DuckDB) for tests ------------------------------------------
# Every month is closed on its own here, from the rows entered before it ended.
MONTH_CLOSE_RESTATEMENTS_SQL = """
WITH read AS (
  SELECT DISTINCT vin, customer_id, model, invoice_date,
         TRY_CAST(trim(replace(price, '.', '')) AS BIGINT) AS price,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS created_at
  FROM sales_raw),
valid AS (
  SELECT *, strftime(invoice_date, '%Y-%m') AS periode FROM read
  WHERE vin IS NOT NULL AND customer_id IS NOT NULL AND model IS NOT NULL AND invoice_date IS NOT NULL
    AND price IS NOT NULL AND created_at IS NOT NULL AND length(vin) <= 20 AND length(model) <= 100),
months AS (SELECT DISTINCT periode, date_trunc('month', invoice_date) + INTERVAL 1 MONTH AS closing FROM valid),
closed AS (
  SELECT m.periode, v.vin, v.price, v.periode AS own FROM months m JOIN valid v ON v.created_at < m.closing
  QUALIFY row_number() OVER (PARTITION BY m.periode, v.vin ORDER BY v.created_at DESC, v.price DESC, v.invoice_date DESC, v.customer_id DESC, v.model DESC) = 1),
final AS (
  SELECT periode, vin, price FROM valid
  QUALIFY row_number() OVER (PARTITION BY vin ORDER BY created_at DESC, price DESC, invoice_date DESC, customer_id DESC, model DESC) = 1),
both_states AS (
  SELECT coalesce(c.periode, f.periode) AS periode, c.price AS c, f.price AS f
  FROM (SELECT * FROM closed WHERE own = periode) c FULL JOIN final f ON c.periode = f.periode AND c.vin = f.vin)
SELECT periode, count(c) AS closed_units, CAST(coalesce(sum(c), 0) AS BIGINT) AS closed_revenue,
       count(f) AS final_units, CAST(coalesce(sum(f), 0) AS BIGINT) AS final_revenue,
       count(*) FILTER (c IS NULL) AS added_units, count(*) FILTER (f IS NULL) AS removed_units,
       count(*) FILTER (c <> f) AS repriced_units
FROM both_states GROUP BY periode
"""
