"""Connected components of a graph whose edges are spread over a cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from campaignlens.operators.components import star_components


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a partition's edges by its spanning forest: every node with its smallest reachable node."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    for edges in batches:
        for a, b in zip(edges["a"].tolist(), edges["b"].tolist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = [(x, root(x)) for x in list(parent)]
    yield pd.DataFrame([(x, r) for x, r in found if x != r], columns=["a", "b"], dtype="int64")


def connected_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that is not its component's smallest.

    ``edges`` has two bigint columns, a and b, never null. ``keep`` stores a
    DataFrame and returns it read back. Union-find shrinks the edges of each
    partition to a forest before the partitions' forests are joined.
    """
    return star_components(keep(edges.select("a", "b").mapInPandas(_union_find, "a long, b long")), keep)
