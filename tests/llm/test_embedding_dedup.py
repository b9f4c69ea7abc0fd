"""Embedding links against comparing every pair, on made-up vectors."""

import numpy as np

from armada.llm import embedding_dedup


def expected(rows, threshold):
    good = [i for i, (v, e, label) in enumerate(rows) if v is not None and label is not None and e and None not in e and np.isfinite(e).all() and np.any(e)]
    links = {v: set() for v, _, _ in rows}
    for i in good:
        for j in good:
            (v, e, label), (w, f, other) = rows[i], rows[j]
            if v != w and label == other and len(e) == len(f):
                e, f = np.float32(e).astype(float), np.float32(f).astype(float)
                if e @ f / np.sqrt((e @ e) * (f @ f)) >= threshold:
                    links[v].add(w)
    out = {}
    for v in links:
        seen, todo = {v}, [v]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[v] = (len(links[v]), min(seen, key=lambda x: (x is None, x or 0)))
    return out


def test_matches_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24))
    rows = []
    for i in range(700):
        near = centres[rng.integers(12)] + rng.normal(size=24) * rng.choice([0.0, 0.1, 0.15, 1.0])
        rows.append((i, [float(x) for x in np.float32(near)], int(rng.integers(3))))
    rows += [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None] + [1.0] * 23, 1), (904, rows[0][1], None)]
    rows += [(905, [2 * x for x in rows[0][1]], rows[0][2]), (906, [], 1), (907, [1.0, 2.0], 1), (908, [1.0, 2.0], 1), rows[3], (909, [float("inf")] * 24, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, id string").repartition(4)
    got = embedding_dedup.link_embeddings(table).collect()
    want = expected(rows, 0.98)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_links, r.component_id) == want[r.vec_id], r
        assert r.kept == (r.vec_id == r.component_id)


def test_no_vectors(spark):
    assert embedding_dedup.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
