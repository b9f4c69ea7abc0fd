"""Vector codes against plain Lloyd rounds over all vectors, on made-up vectors."""

import hashlib

import numpy as np
import pytest

from armada.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def expected(rows):
    good = [(v, e, label) for v, e, label, *_ in rows if e and None not in e and np.isfinite(e).all()]
    good.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    numbers = np.floor(np.float32([e for _, e, _ in good]).astype(float) * 1024).astype(int)
    found, books = [], []
    for part in np.split(numbers, 4, axis=1):
        book = part[:256].copy()
        for step in range(5):
            away = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = away.argmin(axis=1)
            for entry in set(nearest) if step < 4 else ():
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        found.append((nearest, away.min(axis=1)))
        books.append(book)
    codes, errors = np.array([n for n, _ in found]).T, sum(e for _, e in found)
    return sorted(((v, label, bytes(c.tolist()), int(e)) for (v, _, label), c, e in zip(good, codes, errors)), key=str), np.array(books)


def made_up_rows(count):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16)) / 4
    rows = []
    for i in range(count):
        vector = np.float32(centres[rng.integers(30)] + rng.normal(size=16) * rng.choice([0, 1e-3, 0.2]))
        rows.append((i * 7 % 5000, [float(x) for x in vector], int(rng.integers(3)), "x", "y"))
    rows += [(6000, None, 1, "x", "y"), (6001, [float("nan")] * 16, 1, "x", "y"), (6002, [None] * 16, 1, "x", "y"), (6003, [], 1, "x", "y")]
    return rows + [(6004, rows[0][1], None, "x", "y"), (None, rows[1][1], None, "x", "y"), rows[2]]


@pytest.mark.parametrize("count", [100, 3000])
def test_matches_plain_rounds(spark, count):
    rows = made_up_rows(count)
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want, want_books = expected(rows)
    assert np.array_equal(books, want_books)
    assert sorted(((r.vec_id, r.label, bytes(r.code), r.error) for r in codes.collect()), key=str) == want


def test_report_over_a_table(spark, sf001):
    report = vector_codes.vector_codes_report(spark, sf001)
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    want, books = expected(rows)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    per_label = {}
    for _, label, _, error in want:
        per_label[label] = per_label.get(label, 0) + error
    assert sorted(map(tuple, report.collect()), key=str) == sorted(((v, c.hex(), e, per_label[label], digest) for v, label, c, e in want), key=str)


def test_no_vectors_and_other_lengths(spark):
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.count() == books.size == 0
    rows = [(1, [1.0] * 8, 1, "x", "y"), (2, [1.0] * 4, 1, "x", "y")]
    codes, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert [(r.vec_id, bytes(r.code), r.error) for r in codes.collect()] == [(1, bytes(4), 0)]
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 6, 1, "x", "y")], SCHEMA))
