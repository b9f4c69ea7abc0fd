"""Exact dedup against grouping by text in plain Python, on made-up texts."""

import hashlib
import random

from pyspark.sql import functions as F

from armada.llm import exact_dedup

SCHEMA = "doc_id long, text string, keep_id string, kept long, digest string"


def made_up_rows():
    rnd = random.Random(3)
    pool = [None, "", " ", "a", "A", "a ", "é", "é", "line\n", "long text " * 30_000, "long text " * 30_000 + "x"]
    rows = [(i, rnd.choice([*pool, "common", "common", "common", f"own text {i}"]), "x", 1, "y") for i in range(600)]
    return rows + [(700, "twice", "x", 1, "y"), (700, "twice", "x", 2, "y"), (700, "common", "x", 1, "y"), (None, "no id", "x", 1, "y"), (None, "a", "x", 1, "y")]


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def expected(rows):
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc)
    best = {t: max((d for d in docs if d is not None), default=None) for t, docs in groups.items()}
    return sorted(((d, best[t or ""], len(groups[t or ""]), d == best[t or ""], digest(t)) for d, t, *_ in rows), key=str)


def test_matches_plain_python(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(40)
    assert sorted(map(tuple, exact_dedup.mark_copies(table).collect()), key=str) == expected(rows)


def test_texts_that_share_a_digest_stay_apart(spark):
    rows = made_up_rows()
    found = exact_dedup.mark_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), digest=lambda text: F.length(text).cast("string"))
    assert sorted((tuple(r)[:4] for r in found.collect()), key=str) == sorted((r[:4] for r in expected(rows)), key=str)


def test_one_row_of_every_text_stays(spark):
    rows = made_up_rows()
    left = exact_dedup.drop_copies(spark.createDataFrame(rows, SCHEMA))
    assert left.schema == spark.createDataFrame([], SCHEMA).schema
    got = sorted((str(r.doc_id), digest(r.text)) for r in left.collect())
    assert got == sorted({(str(keep_id), sha) for _, keep_id, _, _, sha in expected(rows)})


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0
