"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a``, ``b``).

    The component is its smallest node.  Each round links every node's larger
    neighbours, then its smaller ones, to the smallest node nearby, until
    only stars are left.  A node's neighbours are only aggregated and joined,
    never gathered, so a node may have any number of them.  Loops and
    repeated edges do no harm.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges = stored(edges, "edges")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.union(least.where("u > m")).where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        small = stored(small.where("u > v").distinct(), "edges")
        roles = small.selectExpr("u AS node", "1 AS up", "0 AS down").union(small.selectExpr("v", "0", "1"))
        roles = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        is_star = roles.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()
        edges = small
        if is_star:
            break
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(edges.select("v", "v").distinct())
