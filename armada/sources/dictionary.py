"""The region keyword dictionary.

It holds ordered keyword lists: ``city`` and ``province`` (direction
qualifiers), ``city_prefix`` and ``province_prefix`` (place names) and
``abbreviate_map`` (abbreviation -> full name, carried but not applied).
Short lists are matched by a pattern each, long ones by an index.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armada.functions.regions import KeywordIndex

KEYWORD_LISTS = ("city", "province", "city_prefix", "province_prefix")
#: More keywords than this are looked up in an index.
MOST_IN_PATTERN = 100
#: Characters of a keyword that an index hashes at most.
LONGEST_START = 6

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("keyword", T.StringType(), False),
        T.StructField("expansion", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class RegionDictionary:
    """Keywords in order, or their index, by list name."""

    lists: Mapping[str, Sequence[str] | KeywordIndex] = field(default_factory=dict)

    def prefixes(self, fld: str) -> Sequence[str] | KeywordIndex:
        return self.lists.get(f"{fld}_prefix", ())

    def qualifiers(self, fld: str) -> Sequence[str] | KeywordIndex:
        return self.lists.get(fld, ())


def dictionary_lists(entries: DataFrame) -> DataFrame:
    """One row per list: keywords and expansions ordered by position."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "keyword", "expansion")))
    return (
        entries.select("list_name", "position", "keyword", "expansion")
        .distinct()
        .groupBy("list_name")
        .agg(ordered.alias("_entries"))
        .select(
            "list_name",
            F.col("_entries.keyword").alias("keywords"),
            F.col("_entries.expansion").alias("expansions"),
            F.size("_entries").cast("int").alias("entries"),
        )
    )


def load_region_dictionary(entries: DataFrame, at_most: int = MOST_IN_PATTERN) -> RegionDictionary:
    """Keyword lists from the dictionary rows (list_name, position, keyword, expansion).

    Up to ``at_most`` keywords in all become patterns, longer lists an index.  Either is part of
    the queries that use it, so a dictionary should stay within some megabytes.
    """
    words = entries.where(F.col("list_name").isin(*KEYWORD_LISTS) & (F.col("keyword") != "")).select("list_name", "position", "keyword").distinct()
    few = words.orderBy("list_name", "position", "keyword").limit(at_most + 1).collect()
    if len(few) <= at_most:
        return RegionDictionary({name: [r.keyword for r in few if r.list_name == name] for name in KEYWORD_LISTS})
    return RegionDictionary({name: _keyword_index(words.where(F.col("list_name") == name)) for name in KEYWORD_LISTS})


def _keyword_index(words: DataFrame) -> KeywordIndex:
    """Built by Spark; the result is one text, which queries hold as a constant."""
    shortest, count = words.agg(F.min(F.length("keyword")), F.count("*")).first()
    width, size = min(shortest or 1, LONGEST_START), 2 * count + 1
    held = words.groupBy(KeywordIndex.bucket(F.substring("keyword", 1, width), size).alias("bucket")).agg(
        F.array_sort(F.collect_list(F.struct("position", "keyword")))["keyword"].alias("keywords")
    )
    all_buckets = words.sparkSession.range(size).select(F.col("id").cast("int").alias("bucket")).join(held, "bucket", "left")
    ordered = F.array_sort(F.collect_list(F.struct("bucket", F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"))))
    text = all_buckets.agg(F.to_json(ordered["keywords"])).first()[0]
    return KeywordIndex(width, size, F.from_json(F.lit(text), "array<array<string>>"))


_JSON_SCHEMA = T.StructType(
    [
        T.StructField("city", T.ArrayType(T.StringType())),
        T.StructField("province", T.ArrayType(T.StringType())),
        T.StructField("city_prefix", T.ArrayType(T.StringType())),
        T.StructField("province_prefix", T.ArrayType(T.StringType())),
        T.StructField("abbreviate_map", T.MapType(T.StringType(), T.StringType())),
    ]
)


def read_region_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON keyword document into dictionary rows, keeping list order."""
    doc = spark.read.schema(_JSON_SCHEMA).option("multiLine", True).json(path)
    parts = []
    for name in ("city", "province", "city_prefix", "province_prefix"):
        parts.append(
            doc.select(F.posexplode(name).alias("pos", "keyword")).select(
                F.lit(name).alias("list_name"),
                (F.col("pos") + 1).cast("int").alias("position"),
                "keyword",
                F.lit(None).cast("string").alias("expansion"),
            )
        )
    parts.append(
        doc.select(F.posexplode(F.map_entries("abbreviate_map")).alias("pos", "e")).select(
            F.lit("abbreviate_map").alias("list_name"),
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("e.key").alias("keyword"),
            F.col("e.value").alias("expansion"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
