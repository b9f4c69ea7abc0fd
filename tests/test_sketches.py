"""Sketch operators against exact brute-force answers."""

import random

from pyspark.sql import functions as F

from armada.operators.components import connected_components
from armada.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from armada.plans import sketches


def test_distinct_counts_exact_for_small_groups(spark, sf001):
    df = sketches.approx_distinct_vins_per_month_job(spark, sf001)
    exact = (
        spark.read.parquet(f"{sf001}/after_sales_raw.parquet")
        .where(F.col("service_date").isNotNull())
        .groupBy(F.date_format("service_date", "yyyy-MM").alias("periode"),
                 F.upper(F.regexp_replace("model", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")).alias("model"))
        .agg(F.countDistinct("vin").alias("exact"))
    )
    rows = df.join(exact, ["periode", "model"], "full").collect()
    assert rows and all(r.vins == r.exact for r in rows)


def test_distinct_error_bound_on_large_group(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 150_001).alias("v"))
    got = {r.g: r.n for r in df.groupBy("g").agg(approx_distinct("v").alias("n")).collect()}
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.countDistinct("v").alias("n")).collect()}
    for g in exact:
        assert abs(got[g] - exact[g]) <= 0.05 * exact[g]


def test_heavy_hitters_one_pass(spark):
    rnd = random.Random(7)
    # Made-up ticket stream: one fleet customer with ~30%, a few mid-size, a long tail.
    ids = [1] * 3000 + [2] * 150 + [3] * 60 + [4] * 40 + [rnd.randint(100, 5000) for _ in range(6750)]
    rnd.shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "customer_id bigint").repartition(7)
    n = len(ids)
    exact = {}
    for i in ids:
        exact[i] = exact.get(i, 0) + 1
    got = {r.customer_id: r.estimated for r in heavy_hitters(df, "customer_id", 0.01, max_error=0.004).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.004 * n


def test_quantiles_within_rank_bound(spark):
    values = list(range(1, 10_001))
    random.Random(3).shuffle(values)
    df = spark.createDataFrame([(1, v) for v in values], "g int, v bigint")
    q = df.groupBy("g").agg(approx_quantiles("v", [0.25, 0.5, 0.75]).alias("q")).first().q
    for p, got in zip([0.25, 0.5, 0.75], q):
        assert abs(got - p * 10_000) <= 0.01 * 10_000


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_item = {}
    for m, i in pairs:
        by_item.setdefault(i, set()).add(m)
    for members in by_item.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    linked = {m for ms in by_item.values() if len(ms) > 1 for m in ms}
    comps = {}
    for m in linked:
        comps.setdefault(find(m), []).append(m)
    return {m: min(ms) for ms in comps.values() for m in ms}


def test_connected_components_brute_force(spark):
    rnd = random.Random(11)
    # Made-up ownership pairs, including a long chain 100-101-...-140 and a hub.
    pairs = [(100 + i, f"c{i}") for i in range(40)] + [(101 + i, f"c{i}") for i in range(40)]
    pairs += [(1, f"h{i}") for i in range(30)] + [(200 + i, f"h{i}") for i in range(0, 30, 3)]
    pairs += [(rnd.randint(300, 400), f"r{rnd.randint(0, 60)}") for _ in range(150)]
    pairs += pairs[:20]
    df = spark.createDataFrame(pairs, "customer_id bigint, vin string")
    got = {r.customer_id: r.component for r in connected_components(df, "customer_id", "vin").collect()}
    assert got == _union_find(pairs)
