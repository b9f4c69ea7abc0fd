"""URL rules against plain Python, on made-up URLs."""

import random

from armada.llm import url_filters


def expected(url, allow, block):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, tail = rest[:cut].lower(), rest[cut:]
        path = tail[: min([tail.index(c) for c in "?#" if c in tail], default=len(tail))]
    fits = []
    for rule in [*allow, *block]:
        h, p = rule.split("/", 1)
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(rule), len(h), rule))
    rule = max(fits)[2] if fits else None
    return host, path, rule, "block" if rule in block else "allow"


def test_rules_match_plain_python(spark):
    allow, block = ["org/", "com/fr/", "a.b.com/x"], ["example.org/es/", "example.org/en/1", "com/de/", "b.com/x"]
    rnd = random.Random(4)
    urls = [None, "", "no scheme.org/", "x://", "http://ORG", "http://org/", "http://a.b.com/xy#/z", "http://org?://com/de/", "http://forg/"]
    urls += [
        f"http://{rnd.choice(['', 'WWW.', 'a.b.'])}{rnd.choice(['example', 'b', 'shop'])}.{rnd.choice(['org', 'com', 'net'])}"
        f"{rnd.choice(['/fr/', '/de/', '/es/', '/en/1', '/en/2', '/x', '', '?/de/'])}{rnd.randrange(900)}"
        for _ in range(3000)
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_filters.judge_urls(pages, allow, block).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.url, allow, block), r.url


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000).selectExpr("cast(id as string) key")
    listed = spark.range(0, 20000, 13).selectExpr("cast(id as string) key")
    cascade = url_filters.build_cascade(listed, universe)
    assert len(cascade.levels) > 1
    found = {int(r.key) for r in universe.where(cascade.contains(universe["key"])).collect()}
    assert found == set(range(0, 20000, 13))


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filters.judge_urls(pages, ["org/"], ["com/"]).count() == 0
    one = spark.createDataFrame([(1, "http://a.org/")], pages.schema)
    assert url_filters.judge_urls(one, [], []).first().verdict == "allow"
