"""Joins whose hot keys are dealt to many tasks, on made-up tickets."""

from pyspark.sql import functions as F

from armada.operators import hot_keys, spread_join
from armada.plans import marts


def tickets(spark, n):
    """A third of all tickets belong to customer 7."""
    customer = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5000 + 10).cast("long")
    return spark.range(n).select(F.col("id").cast("string").alias("service_ticket"), F.concat(F.lit("V"), F.col("id") % 20000).alias("vin"),
                                 customer.alias("customer_id"), F.lit("2026-01-02").cast("date").alias("service_date"))


def test_hot_keys_are_found_and_bounded(spark):
    rows = tickets(spark, 60_000)
    assert [r.customer_id for r in hot_keys(rows, "customer_id").collect()] == [7]
    assert hot_keys(spark.range(1000).union(spark.range(1000)), "id").count() <= 1000
    assert hot_keys(rows.limit(0), "customer_id").count() == 0


def test_hot_keys_read_the_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    with_nulls = tickets(spark, 6_000).withColumn("customer_id", F.nullif("customer_id", F.lit(7)))
    rows = with_nulls.mapInArrow(counted, with_nulls.schema)
    assert [r.customer_id for r in hot_keys(rows, "customer_id").collect()] == [None]
    assert seen.value == 6_000


def test_join_gives_the_same_rows_in_even_partitions(spark):
    rows = tickets(spark, 60_000).unionByName(spark.sql("select 'x' service_ticket, 'V' vin, cast(null as long) customer_id, date'2026-01-02' service_date"))
    names = spark.range(4000).select(F.col("id").alias("customer_id"), F.concat(F.lit("n"), "id").alias("name"))
    hot = hot_keys(rows, "customer_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for how in ("inner", "left"):
            got, want = spread_join(rows, names, "customer_id", hot, how), rows.join(names, "customer_id", how)
            assert got.columns == want.columns
            assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        joined = spread_join(rows, names, "customer_id", hot)
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
        assert sizes[-1] < 3 * sizes[len(sizes) // 2]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_yearly_mart_with_a_fleet_customer(spark):
    customers = spark.createDataFrame([(7, "fleet", "2025-01-01 9:00:00"), (11, "eleven", "2025-01-01 9:00:00")], "id long, name string, created_at string")
    addresses = spark.createDataFrame([(1, 7, " a "), (2, 7, "b")], "id long, customer_id long, address string")
    got = marts.customer_service_yearly(tickets(spark, 60_000), customers, addresses)
    counts = {(r.customer_name, r.address): r["count"] for r in got.groupBy("customer_name", "address").count().collect()}
    owners = {}
    for i in range(60_000):
        customer = 7 if i % 3 == 0 else i % 5000 + 10
        if customer in (7, 11):
            owners.setdefault(i % 20000, []).append(customer)
    winners = [max(set(x), key=lambda c: (x.count(c), c)) for x in owners.values()]
    assert counts == {("fleet", "B"): winners.count(7), ("eleven", None): winners.count(11)}
