"""Connected components of a link table, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns a and b) that isn't the least of its component: ``node`` and ``root``.

    Each step points nodes at the least neighbour that they know of, and a node's neighbours are only ever reduced to
    their minimum, so that a node with very many links is no burden.  The number of steps grows with the logarithm of
    the number of nodes.  Links of a node to itself are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    state = None
    while True:
        edges = stage(edges, "components")
        found = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())
        if found == state:
            return edges
        state = found
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = small.union(least).distinct()
