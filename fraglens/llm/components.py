"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.session import persist_table


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable index for each of ``size`` nodes, given links as two index arrays."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        if (a == b).all():
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node named in ``links``.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and loops do not matter, and
    links with a null end are ignored. Returns ``node`` and ``component`` (the smallest node reachable)
    for each node that is not itself the smallest of its component. No links give an empty table.

    Minima are pre-aggregated before each shuffle and the joins may be split by adaptive execution,
    so a node with very many links is never gathered in one task. Each step is written to the shared
    folder, which cuts the lineage and survives lost executors.
    """
    edges = persist_table(_edges(links, "a", "b"), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        large = _edges(both.where("low > high").join(least, "high"), "low", "least")
        parent = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(parent, "high")
        edges = persist_table(
            _edges(small.select("low", "least").unionByName(parent.select(F.col("high").alias("low"), "least")),
                   "low", "least"), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state


def _edges(frame: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links between different nodes, the larger node first."""
    return (frame.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
