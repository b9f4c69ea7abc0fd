"""Connected components against union-find, on made-up links."""

import random

from armada.operators.components import components_of_links


def test_components_of_random_and_long_graphs(spark):
    rnd = random.Random(1)
    links = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(260)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, i) for i in range(2001, 2400)] + [(5, 5), (None, 3), (7, None)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            parent[max(root(a), root(b))] = min(root(a), root(b))
    got = {r.node: r.component for r in components_of_links(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: root(x) for x in list(parent)}
    assert components_of_links(spark.createDataFrame([], "a long, b long")).count() == 0
