"""Water-filling against a plain loop, and what the mix takes."""

import random

import pytest
from pyspark.sql import functions as F

from armada.llm import mixing


def expected_targets(sizes, weights, cap=3):
    total, capped = sum(sizes.values()), {}
    while True:
        free = {s: weights[s] for s in sizes if s not in capped}
        left = total - sum(capped.values())
        targets = capped | {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: cap * sizes[s] for s in free if targets[s] > cap * sizes[s]}
        if not over:
            return targets
        capped |= over


@pytest.fixture(scope="module")
def documents(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        source = rnd.choices([None, "a", "b", "c", "d", "é"], [5, 600, 20, 10, 3, 1])[0]
        rows.append((i, " \t".join(["w"] * rnd.randrange(60)), source, "x"))
    rows += [(9000, None, "a", "x"), (9001, "", "b", "x"), (9002, "w w", "a", "x"), (9002, "w w", "a", "x"), (None, "w", "a", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string").repartition(5)


def test_targets_and_taken_words(spark, documents):
    sized = mixing.measured(documents.drop("target"))
    rows = mixing.with_repetitions(sized, mixing.plan_mixture(sized, mixing.cycled_weights(sized))).collect()
    assert len(rows) == documents.count()
    sizes, taken = {}, {}
    for r in rows:
        assert r._size == len((r.text or "").split())
        assert 0 <= r.repetitions <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r._size
        taken[r.source] = taken.get(r.source, 0) + r._size * r.repetitions
    names = sorted([s for s in sizes if s is not None]) + [None]
    want = expected_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(names)})
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 60, s


def test_mix_repeats_rows_and_agrees_on_reruns(spark, documents):
    count = lambda df: sorted((r.doc_id or -1, r["count"]) for r in df.groupBy("doc_id").count().collect())
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert count(mixed) == count(mixing.mix_documents(documents.repartition(3)))
    assert mixing.mix_documents(documents.where(F.lit(False))).count() == 0
