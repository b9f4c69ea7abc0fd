"""Fingerprints on random texts made for these tests."""

import random

from pyspark.sql import functions as F

from armada.llm import edit_fingerprint as ef


def text(rnd, n):
    return "".join(rnd.choice("etaoin shrdlu\n") for _ in range(n))


def test_likeness_follows_edits():
    rnd = random.Random(8)
    for n in (300, 3000, 40_000):
        a, b = text(rnd, n), text(rnd, n)
        near = lambda x: ef.likeness_of(ef.fingerprint(a), ef.fingerprint(x))
        edited = a[: n // 3] + "#" + a[n // 3 :]
        assert near(a) == 1.0
        assert near(b) < 0.1
        assert 0.3 < near(a[: n // 2] + b[n // 2 :]) < 0.7
        assert near(edited) > near(a[: n // 2] + b[n // 2 :])
        assert abs(near(edited) - ef.likeness_of(ef.fingerprint(edited), ef.fingerprint(a))) < 1e-9


def test_odd_texts():
    texts = ["", "a", "ab", "🙂" * 5, "\ud800", "a" * 300_000]
    prints = [ef.fingerprint(t) for t in texts]
    assert len(set(prints)) == len(prints) and ef.fingerprint(None) == ef.fingerprint("")
    assert all(0 <= ef.likeness_of(x, y) <= 1 for x in prints for y in prints)


def test_find_near(spark):
    rnd = random.Random(9)
    texts = [text(rnd, 600) for _ in range(60)]
    rows = list(enumerate(texts)) + [(100 + i, t[:590] + "changed") for i, t in enumerate(texts)] + [(300, None), (301, texts[0])]
    prints = ef.with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.query_id, r.doc_id) for r in ef.find_near(prints.where("doc_id < 60"), prints).collect()}
    assert {(i, 100 + i) for i in range(60)} | {(0, 301)} == found
    assert prints.limit(0).select(F.size(ef.band_keys("fingerprint"))).count() == 0
