"""Connected groups of a graph given as links, found by Spark jobs alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprev.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``, both long) but the roots.

    The root is the smallest node of a group; links to itself and repeated links do no
    harm. Each pass points every node's larger neighbours, and then its smaller ones, at the
    smallest node it knows, which shortens all paths at once; passes number about the
    logarithm of the longest path. A node with very many links is never gathered: only
    minima are grouped, and they are joined back to the links.
    """
    both = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = stored(both.distinct(), "links")
    seen = None
    while True:
        turned = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = turned.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("m", "node").alias("m"))
        # Larger neighbours of a node point at the smallest node that it knows.
        large = (
            turned.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("m").alias("root"))
        )
        large = stored(large.distinct(), "links")
        # Smaller neighbours and the node itself point at the smallest neighbour.
        least = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(least, "node")
        small = (
            small.where("root <> m")
            .select(F.col("root").alias("node"), F.col("m").alias("root"))
            .unionByName(least.select("node", F.col("m").alias("root")))
        )
        edges = stored(small.distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state
