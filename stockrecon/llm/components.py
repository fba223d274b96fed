"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.sinks.tables import stored


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is its component's smallest node.

    Each round hangs a node's larger neighbours, then its smaller ones, on its smallest
    neighbour. That keeps the components, never adds links and ends in stars after a
    number of rounds that grows with the logarithm of the longest chain.
    """
    def to_smallest(both: DataFrame, larger: bool) -> DataFrame:
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        kept = both.where("b > a" if larger else "b < a")
        hung = kept.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            hung = hung.union(smallest.select("a", F.col("m").alias("b")))
        return hung.where("a != b").distinct()

    def signature(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # Every link points from the larger node to the smaller one.
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    seen = signature(links)
    for _ in range(max_rounds):
        if not seen[0]:
            break
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(to_smallest(to_smallest(both, larger=True), larger=False), "links")
        now = signature(links)
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
