"""Connected components of a distributed link table by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.session import cut_lineage


LINKS_PER_TASK = 250_000


def _lowest(pairs: DataFrame) -> DataFrame:
    """(u, m): the smallest of u and its neighbours; combined map-side, so a hub costs one row per task."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them.  Takes links with u > v."""
    low = _lowest(links)
    moved = links.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()


def _settled(links: DataFrame) -> DataFrame:
    """Checkpoint the links and read them back in as many tasks as their number calls for."""
    links = cut_lineage(links)
    return links.coalesce(1 + links.count() // LINKS_PER_TASK)


def _stars_only(links: DataFrame) -> bool:
    """Whether every link leads straight to the smallest node of its component."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of one ordered type, the ends of each link, in any
    order (text is compared by its bytes); links with a null end and links of a node to itself add nothing.  Returns
    ``(node, component)`` for every node that has a link to another node.

    Each round is a few shuffles of the link table, cut by a reliable
    checkpoint; the number of rounds grows with the logarithm of the longest
    chain.  Nothing is gathered on one machine.
    """
    a, b = links.columns
    state = _settled(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    while not _stars_only(state):
        state = _settled(small_star(large_star(state)))
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        state.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
