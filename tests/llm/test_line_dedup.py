"""Line dedup against a plain Python version, on made-up lines."""

import random

from armada.llm import line_dedup

SCHEMA = "doc_id long, text string, lines string, n_lines long"


def expected(rows):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        gone = lambda x: doc is not None and len(holders.get(key(x), ())) >= 3 and max(holders[key(x)]) != doc
        kept = [x for x in lines if not gone(x)]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_matches_plain_python(spark):
    rnd = random.Random(5)
    pool = ["Read more about this page", "  READ MORE ABOUT THIS PAGE\r", "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ", "éééééééééééééééééééé", "short", "", "exactly twenty chars", "nineteen characters", "\u00a0spaced no-break line kept apart"]
    rows = [(i, "\n".join(rnd.choices([*pool, f"own line of document number {i}"], k=rnd.randrange(1, 9))), "x", 0) for i in range(200)]
    rows += [(500, None, "x", 0), (501, "", "x", 0), (None, pool[0], "x", 0), (502, pool[0], "x", 0), (502, pool[0], "x", 0), (503, (pool[0] + "\n") * 5000, "x", 0)]
    done = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in done.collect()), key=str)
    assert got == expected(rows)


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
