"""Whitening against numpy on all vectors at once, on made-up vectors."""

import numpy as np
import pytest

from armada.llm import whitening

SCHEMA = "vec_id long, x array<long>, whitened string, weight string"


def made_up_rows():
    rng = np.random.default_rng(8)
    mixing = rng.normal(size=(6, 6)) * 20
    vectors = np.floor(rng.normal(size=(400, 6)) @ mixing).astype(int) + 1_000_000
    picks = np.concatenate([np.arange(400), rng.integers(0, 400, 200), np.zeros(300, dtype=int)])
    return [(i, vectors[p].tolist(), "x", "y") for i, p in enumerate(picks)]


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_matches_numpy(spark, weigh_copies):
    rows = made_up_rows()
    odd = [(9000, None, "x", "y"), (9001, [], "x", "y"), (9002, [None] * 6, "x", "y"), (9003, [1, 2], "x", "y"), (None, rows[0][1], "x", "y"), rows[5]]
    done, fit = whitening.whiten_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=4, weigh_copies=weigh_copies)
    kept = np.array([r[1] for r in [*rows, *odd[-2:]]])
    fitted = kept if weigh_copies else np.unique(kept, axis=0)
    mean = fitted.mean(axis=0)
    values, axes = np.linalg.eigh((fitted - mean).T @ (fitted - mean) / len(fitted))
    assert fit.n == len(fitted) and fit.sums == fitted.sum(axis=0).tolist()
    assert np.allclose(fit.variances, values[::-1][:4], rtol=1e-9) and np.isclose(fit.total_variance, values.sum())
    assert fit.identity_error < 1e-9
    got = done.collect()
    assert sorted(str((r.vec_id, r.x)) for r in got) == sorted(str((r[0], r[1])) for r in [*rows, *odd[-2:]])
    want = (np.array([r.x for r in got]) - mean) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array([r.whitened for r in got])
    assert np.allclose(whitened * np.sign((whitened * want).sum(axis=0)), want, atol=1e-7)


def test_report_over_a_table(spark, sf001):
    rows = whitening.whitening_report(spark, sf001).collect()
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    x = np.array([np.floor(np.float64(r.embedding) * 64) for r in table]).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    deviation = dict(zip((r.vec_id for r in table), ((n * x - sums) ** 2).sum(axis=1).tolist()))
    assert len(rows) == 16 * len(table)
    assert all(r.n == n and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-9 for r in rows)
    assert {r.component for r in rows} == set(range(1, 17))
    values = np.linalg.eigvalsh(np.cov(fitted, rowvar=False, bias=True))[::-1]
    assert all(np.isclose(r.explained, values[r.component - 1] / values.sum(), rtol=1e-9) for r in rows)


def test_no_vectors_and_equal_vectors(spark):
    done, fit = whitening.whiten_vectors(spark.createDataFrame([], SCHEMA))
    assert done.count() == fit.n == 0
    done, fit = whitening.whiten_vectors(spark.createDataFrame([(i, [5, 7], "x", "y") for i in range(3)], SCHEMA))
    assert [r.whitened for r in done.collect()] == [[]] * 3 and fit.n == 1
