"""Connected components by alternating star contractions.

Each round replaces the edges twice: every node's larger neighbours are linked
to its smallest neighbour, then every node's smaller neighbours are.  Paths
shrink to stars in a number of rounds that grows with the logarithm of their
length.  A round only joins edges with one minimum per node, so a node with
very many edges is split like any skewed join key, and each round's edges are
written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armada.staging import staged


def components_of_links(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another node.

    ``component`` is the smallest node reachable.  Repeated links, links of a
    node with itself and links with a null end are ignored.
    """
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    links = staged(links.distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before or state[0] == 0:
            return links.select("node", F.col("low").alias("component")).union(links.select("low", "low").distinct())
        before = state
        both = links.union(links.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("lowest"))
        large = both.where("low > node").join(lowest, "node").select(F.col("low").alias("node"), F.least("node", "lowest").alias("low")).distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("lowest"))
        small = large.join(lowest, "node").where("low > lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        links = staged(small.union(lowest).distinct(), "links")


def connected_components(pairs: DataFrame, member: str, item: str) -> DataFrame:
    """(member, component) for members sharing an item with another member.

    ``component`` is the smallest member id of its component.  Members that
    share no item with anybody are not returned.
    """
    held = pairs.select(F.col(member).alias("_member"), F.col(item).alias("_item")).where("_member is not null and _item is not null")
    first = held.groupBy("_item").agg(F.min("_member").alias("_first"))
    links = held.join(first, "_item").where("_member > _first")
    return components_of_links(links, "_member", "_first").withColumnRenamed("node", member)
