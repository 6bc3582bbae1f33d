"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for each node of ``links`` (a, b), the smallest node that it reaches.

    Alternates the large-star and small-star steps, which hang every node under the smallest
    neighbour it knows of, until no link changes. Each step is an aggregation and a join,
    so a node with very many links is no task's burden. Nodes without links don't appear.
    """
    def hang(edges: DataFrame, large: bool) -> DataFrame:
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
        first = ways.groupBy("a").agg(F.min("b").alias("first"))
        # A node itself moves once, with the first of its neighbours; the others move if they are larger, or all of them.
        moved = F.array(F.when(F.col("b") == F.col("first"), F.col("a")), F.when((F.col("b") > F.col("a")) | F.lit(not large), F.col("b")))
        return ways.join(first, "a").select(F.explode(moved).alias("a"), F.least("first", "a").alias("b")).where("a > b").distinct()

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        # Each step reads its edges several times. Stored in between, they keep the plans, and the driver's memory for them, small.
        edges = materialize(hang(materialize(hang(edges, True)), False))
        seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
