"""Marts kept current from the raw tables read as streams.

The running aggregates live in Spark's state store (checkpointed, so a
restart resumes the totals); every micro-batch emits the keys it changed
(``update`` mode) and ``foreachBatch`` upserts them into the mart,
rewriting only the periods they belong to.  Replaying a batch writes the
same values again.  No watermark is set on purpose: a ticket of any age
still updates its year.  For very large key spaces use the RocksDB state
store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.contracts import SALES_MONTHLY, SALES_RAW, AFTER_SALES_RAW
from armada.functions import month_of, parse_grouped_int, price_class, service_priority, year_of
from armada.plans.marts import refresh_partitions
from armada.session import run_timestamp, timestamp_literal
from armada.sinks import TableStore
from armada.streaming.landing import ANY_AGE

SERVICE_COUNT_KEY = ["periode", "vin", "customer_id"]


def table_stream(spark: SparkSession, folder: str, table: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<table>.parquet`` of ``folder``, one file or a folder of files, as a
    stream; files of any age count."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{table}.parquet}}")


def sales_totals(sales: DataFrame) -> DataFrame:
    price = parse_grouped_int(F.col("price"))
    return (
        sales.select(month_of(F.col("invoice_date")).alias("periode"), price_class(price).alias("class"), "model",
                     price.alias("price"))
        .where(F.col("periode").isNotNull() & F.col("class").isNotNull())
        .groupBy("periode", "class", "model")
        .agg(F.sum("price").cast("bigint").alias("total_sales"))
    )


def service_totals(tickets: DataFrame) -> DataFrame:
    return (
        tickets.where(F.col("service_date").isNotNull())
        .groupBy(year_of(F.col("service_date")).alias("periode"), "vin", "customer_id")
        .agg(F.count("service_ticket").alias("count_service"))
    )


def _start(updates: DataFrame, checkpoint: str, sink, processing_time: str | None):
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_sales_monthly_stream(spark: SparkSession, folder: str, store: TableStore, checkpoint: str,
                             table: str = SALES_RAW.name, max_files_per_trigger: int | None = None,
                             processing_time: str | None = None, mart: str = SALES_MONTHLY.name):
    def sink(changed: DataFrame, batch_id: int) -> None:
        changed = store.stage(changed, "changed-totals")
        rows = changed.withColumn("last_updated", timestamp_literal(run_timestamp()))
        refresh_partitions(store, mart, rows, list(SALES_MONTHLY.key))

    stream = table_stream(spark, folder, table, SALES_RAW.schema, max_files_per_trigger)
    return _start(sales_totals(stream), checkpoint, sink, processing_time)


def run_service_counts_stream(spark: SparkSession, folder: str, store: TableStore, checkpoint: str,
                              table: str = AFTER_SALES_RAW.name, max_files_per_trigger: int | None = None,
                              processing_time: str | None = None, mart: str = "service_counts"):
    def sink(changed: DataFrame, batch_id: int) -> None:
        changed = store.stage(changed, "changed-counts")
        rows = changed.withColumn("priority", service_priority(F.col("count_service")))
        refresh_partitions(store, mart, rows, SERVICE_COUNT_KEY)

    stream = table_stream(spark, folder, table, AFTER_SALES_RAW.schema, max_files_per_trigger)
    return _start(service_totals(stream), checkpoint, sink, processing_time)


# -- jobs over a folder of tables ----------------------------------------------
def _work(spark: SparkSession):
    from armada.session import workspace

    root = workspace(spark, "streams")
    return TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"


def stream_sales_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    store, ckpt = _work(spark)
    run_sales_monthly_stream(spark, folder, store, ckpt).awaitTermination()
    return store.read(SALES_MONTHLY.name).select(*SALES_MONTHLY.schema.fieldNames())


def stream_service_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    store, ckpt = _work(spark)
    run_service_counts_stream(spark, folder, store, ckpt).awaitTermination()
    return store.read("service_counts").select(*SERVICE_COUNT_KEY, "count_service", "priority")
