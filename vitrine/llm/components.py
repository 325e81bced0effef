"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node reachable.  Each round hangs every
    node's larger neighbours, then its smaller ones, under the smallest
    neighbour (large star, small star), so long chains shorten by a factor
    per round.  Only links move between rounds; each round is written to the
    shared checkpoint folder.  Null ends and self-links are ignored.
    """
    links = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct()
    )
    seen = None
    while True:
        links, found = materialize(
            links, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest")
        )
        state = (found["n"], found["digest"])
        if state == seen or not found["n"]:
            break
        seen = state
        links = _small_star(_large_star(links))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return (
        links.join(lowest, "a")
        .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        .where("a > b")
        .distinct()
    )


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For the points 0..n-1 linked by the pairs (left, right): the smallest point reachable from each.

    Tasks use it to pass on one link per point instead of all pairs of a dense group.
    """
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
