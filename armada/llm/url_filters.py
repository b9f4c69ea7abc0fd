"""URL filters: allow and block rules looked up in Bloom filter cascades.

A cascade answers exactly whether a key is listed, for every key of a stated
universe.  Level 1 is a Bloom filter of the listed keys; level 2 holds the keys
of the universe that level 1 takes for listed by mistake; level 3 the listed
keys that level 2 takes for such mistakes, and so on until a level makes none.
The first level without the key decides.  Filters are byte strings inside the
expression, so a lookup needs neither a join nor a shuffle.

A rule is ``host/path``: it fits its host and all subdomains where the URL's
path starts with the rule's path; the longest fitting rule wins.  The universe
is therefore every host suffix of a URL combined with its path prefixes of the
lengths that rules have.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armada.staging import staged
from armada.sources.tables import read_table

HASHES = 4
#: Largest filter, in slots of one byte.  Lists that need more are refused.
MAX_SLOTS = 1 << 23
#: Share of wrong answers of all levels after the first.
LATER_ERROR = 1 / 64

#: Rules of the crawl report: language sections that are wanted or not.
CRAWL_ALLOW = ("org/", "com/fr/")
CRAWL_BLOCK = ("example.org/es/", "example.org/en/1", "com/de/")


@dataclass(frozen=True)
class Cascade:
    """Bloom filters by level, each a byte string with one byte per slot."""

    levels: tuple[bytes, ...]

    def contains(self, key: Column) -> Column:
        """Whether ``key``, a key of the universe, is listed."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            listed = F.when(_in_filter(key, level, self.levels[level]), listed).otherwise(level % 2 == 1)
        return listed


def _slot(key: Column, level: int, number: int, slots: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level * HASHES + number), key), F.lit(slots))


def _in_filter(key: Column, level: int, bits: bytes) -> Column:
    found = F.lit(True)
    for number in range(HASHES):
        at = _slot(key, level, number, len(bits)).cast("int") + 1
        found = found & (F.substring(F.lit(bits), at, F.lit(1)) == F.lit(b"\x01"))
    return found


def _build_filter(keys: DataFrame, level: int, error: float) -> bytes | None:
    """A filter of all keys of a table with one column; None if it has none."""
    n = keys.count()
    if n == 0:
        return None
    slots = max(64, math.ceil(HASHES * n / -math.log1p(-(error ** (1 / HASHES)))))
    if slots > MAX_SLOTS:
        raise ValueError(f"{n} keys need a filter of {slots} bytes; use a join for lists beyond {MAX_SLOTS} bytes")
    key = F.col(keys.columns[0])
    marked = keys.select(F.explode(F.array(*(_slot(key, level, i, slots) for i in range(HASHES)))).alias("slot"))
    bits = bytearray(slots)
    for slot in marked.agg(F.collect_set("slot")).first()[0]:
        bits[slot] = 1
    return bytes(bits)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade of ``listed`` over ``universe`` (tables with one key column).

    Duplicates and nulls don't matter.  The first filter's error is set so that
    about as many keys pass it by mistake as are listed; only those leave the
    scan of the universe, so the filters grow with the list and hardly with the
    corpus.
    """
    listed = listed.toDF("key").where("key is not null").distinct()
    universe = universe.toDF("key").where("key is not null")
    error = min(0.5, max(1, listed.count()) / max(1, universe.count()))
    first = _build_filter(listed, 0, error)
    if first is None:
        return Cascade(())
    levels = [first]
    mistaken = universe.where(_in_filter(F.col("key"), 0, first)).distinct().join(listed, "key", "left_anti")
    inside, outside = staged(mistaken, "cascade"), listed
    while bits := _build_filter(inside, len(levels), LATER_ERROR):
        wrong = outside.where(_in_filter(F.col("key"), len(levels), bits))
        levels.append(bits)
        inside, outside = wrong, inside
    return Cascade(tuple(levels))


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end,
    with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Text from the end of the host to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _candidates(host: Column, path: Column, lengths: Iterable[int]) -> Column:
    """Every rule text that could fit, as (length, host length, text)."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))

    def with_prefixes(suffix: Column) -> Column:
        prefixes = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]
        return F.transform(
            F.filter(F.array(*prefixes), lambda p: p.isNotNull()),
            lambda p: F.struct((F.length(suffix) + F.length(p)).alias("n"), F.length(suffix).alias("host_n"), F.concat(suffix, p).alias("rule")),
        )

    return F.flatten(F.transform(suffixes, with_prefixes))


def _longest_listed(cascade: Cascade) -> Column:
    return F.array_max(F.filter("_candidates", lambda c: cascade.contains(c["rule"])))


def judge_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rule`` is the longest fitting rule, null if none fits; then the URL is
    unlisted and gets the ``default`` verdict.  A text listed as both is blocked.
    Null URLs and those without ``://`` have empty host and path.  Columns of
    ``pages`` with the names of results are replaced.
    """
    spark = pages.sparkSession
    allow, block = sorted(set(allow) - set(block)), sorted(set(block))
    lengths = sorted({len(rule) - rule.index("/") for rule in [*allow, *block]})
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    if not lengths:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    parts = pages.select(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).distinct()
    keys = parts.select(F.explode(_candidates(F.col("host"), F.col("path"), lengths)).alias("c")).select("c.rule")
    best = {}
    for verdict, rules in (("allow", allow), ("block", block)):
        cascade = build_cascade(spark.createDataFrame([(r,) for r in rules], "key string"), keys)
        best[f"_{verdict}"] = _longest_listed(cascade)
    judged = judged.withColumn("_candidates", _candidates(F.col("host"), F.col("path"), lengths)).withColumns(best)
    winner = F.greatest("_allow", "_block")
    return judged.withColumns(
        {"rule": winner["rule"], "verdict": F.when(winner.isNull(), default).when(winner == F.col("_block"), "block").otherwise("allow")}
    ).drop("_candidates", "_allow", "_block")


def url_verdict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_ALLOW, CRAWL_BLOCK).select("page_id", "host", "path", "rule", "verdict")
