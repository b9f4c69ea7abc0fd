"""The Jaccard join against comparing every pair, on made-up texts."""

import random
import re

from armada.llm import ngram_join


def expected(rows):
    sets = []
    for _, text in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(a & b)
            if common and 100 * common >= 80 * (len(a) + len(b) - common):
                parent[root(i)] = root(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        low[root(i)] = min(low.get(root(i), doc), doc)
    return {doc: (len(sets[i]), low[root(i)]) for i, (doc, _) in enumerate(rows)}


def edited(rnd, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rnd.randrange(len(words))] = f"new{rnd.randrange(10**6)}"
    return words


def test_matches_comparing_every_pair(spark):
    rnd = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rnd.choices(vocabulary, k=40)
    texts = []
    for size, copies, changes in ((120, 150, 6), (60, 40, 2), (300, 30, 12), (9, 10, 1), (200, 25, 8)):
        base = rnd.choices(vocabulary, k=size)
        texts += [edited(rnd, base, rnd.randrange(changes + 1)) for _ in range(copies)]
    for _ in range(150):
        own = rnd.choices(vocabulary, k=rnd.randrange(1, 120))
        at = rnd.randrange(len(own))
        texts.append(own[:at] + passage + own[at:])
    chain = rnd.choices(vocabulary, k=100)
    for _ in range(12):
        chain = edited(rnd, chain, 1)
        texts.append(chain)
    texts = [" ".join(t) for t in texts] + ["a b", "A\tB ", "a b c", "", " \n ", None, "É", "é", texts[0] and " ".join(texts[0]).upper(), "x " * 30_000]
    order = list(range(len(texts)))
    rnd.shuffle(order)
    rows = list(zip(order, texts))
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n long, same string").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(table).collect()}
    want = expected(rows)
    assert len({c for _, c in want.values()}) < len(rows) - 150
    assert got == want


def test_short_texts_edited_at_both_ends(spark):
    """The middle text links two others that don't link with each other."""
    rnd = random.Random(3)
    texts = []
    for family in range(120):
        base = [f"f{family}w{i}" for i in range(rnd.randrange(13, 22))]
        texts += [base, base[:-1] + ["last"], ["first"] + base[1:]]
    rows = list(zip(rnd.sample(range(len(texts)), len(texts)), map(" ".join, texts)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(table).collect()}
    assert got == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    rows = [(4, "one two three"), (4, "one two three"), (None, "one two three"), (2, "One two\nthree"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(ngram_join.near_duplicates(table).collect(), key=str)
    assert len(got) == 5 and sum(r.component_id == 2 for r in got) == 4
    assert ngram_join.near_duplicates(table.limit(0)).count() == 0
