"""Connected components of a graph whose edges are spread over a cluster."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that is not its component's smallest.

    ``edges`` has two bigint columns, a and b, never null, with a > b. ``keep``
    stores a DataFrame and returns it read back. Every node is linked to the
    smallest of its neighbours, in turn through larger and smaller ones, until
    each component is a star. No node's neighbours are ever gathered in one place.
    """
    while True:
        parents = edges.groupBy("a").agg(F.count("b").alias("n"))
        middle = edges.select(F.col("b").alias("a")).join(parents, "a", "left_semi")
        if parents.where("n > 1").isEmpty() and middle.isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = keep(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = keep(small.union(least).distinct())
