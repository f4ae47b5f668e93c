"""Groups of records that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.sources.store import saved


def components(links: DataFrame) -> DataFrame:
    """``node, root``: the least node reachable over ``links`` (columns ``a, b``), for each node that has a link.

    Alternates two star operations.  In the first every node hands its larger
    neighbours to the least node it knows; in the second it does so with its
    smaller neighbours.  The links become stars around the roots after few
    repetitions, also for long chains, and each step is a join, so no node's
    neighbours are gathered in one row.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = state
        ways = links.union(links.select("b", "a"))
        least = ways.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(smaller.union(least).distinct(), "links")


def components_by_hubs(links: DataFrame) -> DataFrame:
    """:func:`components` for ``links`` from nodes ``a`` to hubs ``b``, where no hub is an ``a``; the root is one of the hubs.

    A node with one hub goes where that hub goes.  So only hubs are searched for groups, over the
    links that nodes with several hubs make between them, and the nodes follow in one join.
    """
    links = saved(links.distinct(), "hub-links")
    least = saved(links.groupBy("a").agg(F.min("b").alias("hub"), F.max("b").alias("top")), "hubs")
    between = links.join(least.where("hub < top"), "a").where("b <> hub").select(F.col("b").alias("a"), F.col("hub").alias("b"))
    groups = components(between)
    nodes = least.join(groups, least["hub"] == groups["node"], "left").select(F.col("a").alias("node"), F.coalesce("root", "hub").alias("root"))
    return nodes.union(groups)


def groups_by_shared_value(rows: DataFrame, node: str, value: str) -> DataFrame:
    """``node, root`` for nodes that share a value with another one, directly or through others.

    Each value links its nodes to the least of them, so a value that a million nodes share
    makes a million links and not their square.
    """
    hubs = rows.groupBy(value).agg(F.min(node).alias("b"))
    return components(rows.join(hubs, value).select(F.col(node).alias("a"), "b"))
