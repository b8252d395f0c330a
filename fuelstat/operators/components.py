"""Connected components of large graphs, as iterated Spark aggregations and joins.

Every round hangs the neighbours of each node on the smallest of them, first
the larger neighbours and then the smaller ones. This keeps the components,
and shortens paths by about half: a chain of n links needs about log2(n)
rounds. At the end every node hangs directly on the smallest node of its
component.

Minima are pre-aggregated before they are shuffled and joined back to the
links, so a node with very many links is no single task's work. Each round's
links are checkpointed to the shared folder, which keeps the plan short and
lets a lost executor recompute from the last round rather than from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstat.session import cut_lineage


def _hang(links: DataFrame) -> DataFrame:
    """Links (a, b) with ``m``, the smallest b of each a."""
    smallest = links.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("m"))
    return links.join(smallest, F.col("a") == F.col("_a"))


def _round(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b; returns such links."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = _hang(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    hung = _hang(larger.distinct())
    return hung.select("a", F.col("m").alias("b")).unionAll(
        hung.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    ).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one other at most, and on none that hangs itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionAll(
        links.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.sum("holds").alias("holds"))
    return nodes.where("hangs > 1 or (hangs = 1 and holds > 0)").isEmpty()


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node that each linked node can reach, itself included.

    Links without direction; repeated links are harmless, and a node linked
    only with itself or with null does not appear.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links = cut_lineage(links.distinct())
    while not _settled(links):
        links = cut_lineage(_round(links))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component): the smallest node of each node's component.

    ``memberships`` holds (node, key) pairs; nodes that share a key are linked,
    through its smallest node, so a key never expands into pairs of nodes. A
    node without keys should be given a key of its own, so that it appears.
    """
    pairs = memberships.select(F.col(node).alias("a"), F.col(key).alias("k"))
    smallest = pairs.where("k is not null").groupBy("k").agg(F.min("a").alias("b"))
    found = link_components(pairs.join(smallest, "k").select("a", "b"))
    found = found.select(F.col("node").alias("_n"), "component")
    nodes = pairs.select("a").distinct()
    return nodes.join(found, F.col("a") == F.col("_n"), "left").select(
        F.col("a").alias(node), F.coalesce("component", "a").alias("component")
    )
