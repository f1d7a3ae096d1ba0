"""Connected components of a graph given as links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from aerolake.llm.repeats import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as node and root, the smallest node of its component.

    Each round links every node's neighbours to the smallest node that it
    knows, in turn over larger and over smaller neighbours.  Components of
    any shape become stars in few rounds, and a node's neighbours are never
    gathered in one place.
    """
    edges = stored(links.where("a <> b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Stored, so that the join can split the many links of one node over tasks.
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "roots")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        # Now every link leads from a larger to a smaller node.
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        joined = larger.join(smallest, "a")
        smaller = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").unionByName(
            smallest.select("a", F.col("root").alias("b")))
        after = stored(smaller.distinct(), "links")
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after


def component_ids(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` (node, least: the smallest id behind it), unique by node, as
    node and ``component_id``, the smallest id of the component.  ``roots`` are
    components as above; other nodes stand alone."""
    # Both sides of the join are stored, so that it can split one large component over tasks.
    rooted = stored(members.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root")), "rooted")
    least = stored(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "least-ids")
    return stored(rooted.join(least, "root").select("node", "component_id"), "component-ids")
