"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcast.llm.storage import stored


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
    joined = edges.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return joined.unionByName(smallest.withColumnRenamed("root", "b"))


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b: bigint) but the components' smallest nodes.

    The component is its smallest node.  Each round halves long paths, so the number of rounds grows with the
    logarithm of the graph; every round is a stored table.
    """
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        stars = stored(_smaller_to_smallest(_larger_to_smallest(stars).distinct()).distinct(), "components")
