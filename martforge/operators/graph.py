"""Connected components of nodes that share attribute values, by alternating stars.

Each attribute value links its nodes to the smallest of them.  Rounds of two
steps then shrink the links to stars: every node hands its larger neighbours,
and then its smaller ones, to the smallest node it knows.  The number of rounds
grows with the logarithm of a component's width, and the loop ends when the
links no longer change.  Each step joins links with one row per node, read back
from storage, so Spark can split the partition of a value or node that a large
share of all rows has in common.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import stored


def _star(links: DataFrame) -> DataFrame:
    """Hand each neighbour ``b`` of a node ``a``, and ``a`` itself, to the smallest of them all."""
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "least")
    handed = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return handed.unionByName(own).filter(F.col("a") != F.col("b")).distinct()


def _widen(links: DataFrame) -> DataFrame:
    """Hand each larger neighbour of a node to the smallest node among the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.min("b").alias("least")), "least")
    return (both.join(least, "a").filter(F.col("b") > F.col("a"))
                .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def connected_components(pairs: DataFrame, scope: Sequence[str], node: str, attr: str) -> DataFrame:
    """Label each ``(scope, node)`` with the smallest node of its component.

    ``pairs`` holds ``scope`` columns, a ``node`` and an ``attr`` value; NULL
    attributes link nothing.  Returns ``scope``, ``node`` and ``label``.
    """
    scope = list(scope)
    members = stored(pairs.filter(F.col(attr).isNotNull() & F.col(node).isNotNull())
                          .select(F.struct(*scope, node).alias("a"), F.struct(*scope, attr).alias("attr"))
                          .distinct(), "members")
    roots = stored(members.groupBy("attr").agg(F.min("a").alias("b")), "roots")
    links = stored(members.join(roots, "attr").select("a", "b").filter(F.col("a") != F.col("b")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        links = stored(_star(stored(_widen(links), "links")), "links")
    labelled = (members.select("a").distinct().join(links, "a", "left")
                       .select("a.*", F.coalesce(F.col(f"b.{node}"), F.col(f"a.{node}")).alias("label")))
    return labelled.select(*scope, node, "label")


def component_groups(labels: DataFrame, scope: Sequence[str], node: str,
                     min_size: int = 2) -> DataFrame:
    """Members of components with at least ``min_size`` nodes, with ``group_id`` and ``group_size``."""
    sizes = labels.groupBy(*scope, "label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, [*scope, "label"])
                  .filter(F.col("group_size") >= min_size)
                  .select(*scope, node, F.col("label").alias("group_id"), "group_size"))
