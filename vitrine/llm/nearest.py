"""Approximate nearest neighbours by counting collisions in single projections.

Vectors are projected on many random lines and sorted along each.  Around a
query's own place on every line a window grows, as if its hash buckets were
merged step by step.  A vector that lies in enough of the windows is compared
with the query.  The windows stop growing once any vector nearer than those
found would have been met with high probability.  The largest inner product
becomes the smallest distance by giving every vector one more component that
makes all lengths equal.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.vectors import matrix, usable
from vitrine.session import checkpoint

#: Lines, the share of windows that makes a candidate, and standard deviations by which a near vector must pass it.
LINES, SHARE, MARGIN = 32, 0.4, 1.0
#: Half-widths of the windows, in lengths of the longest vector.
WIDTHS = [0.1, 0.3, 0.6, 0.7, 0.8, 0.9, 1, 1.2, 1.5, 2, 3]
#: Vectors and queries compared in one task.
BLOCK, QUERIES = 1 << 16, 1 << 8


def nearest(vectors: DataFrame, queries: Column, *, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found with the largest inner product for each query.

    ``queries`` tells which rows are queries; a query is not its own
    neighbour.  Ties go to the smaller id.  Rows without an id and vectors
    that are null, zero or not finite take no part, nor do vectors of another
    length than the query's.  Rows that repeat with the same id and vector
    count once.  An empty table gives an empty result.
    """
    clean = checkpoint(
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks"))
        .where(usable("vector") & F.col("id").isNotNull())
        .dropDuplicates(["id", "vector"])
    )
    sizes = clean.agg(F.count("*"), F.count_if("asks"), F.max(_norm("vector"))).first()
    blocks, parts = math.ceil(sizes[0] / BLOCK) or 1, math.ceil(sizes[1] / QUERIES) or 1
    longest = math.sqrt(sizes[2] or 0)

    def deal(own: int, other: int, first: str, second: str) -> list[Column]:
        return [F.pmod(F.xxhash64("id"), F.lit(own)).alias(first), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(second)]

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in rows.groupby(rows["vector"].map(len)):
            asks = same["asks"].to_numpy(bool)
            if asks.any() and not asks.all():
                found.append(_search(same[~asks], same[asks], k, longest))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    # every vector meets every block of queries once, in blocks that fit a task
    stored = clean.select("id", "vector", F.lit(False).alias("asks"), *deal(blocks, parts, "block", "part"))
    asked = clean.where("asks").select("id", "vector", "asks", *deal(parts, blocks, "part", "block"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        stored.unionByName(asked)
        .groupBy("block", "part")
        .applyInPandas(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _norm(vector: str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)


def _search(stored: pd.DataFrame, asked: pd.DataFrame, k: int, longest: float) -> pd.DataFrame:
    """The best ``k`` vectors of one block for each query."""
    ids, data = stored["id"].to_numpy(np.int64), matrix(stored["vector"])
    names, queries = asked["id"].to_numpy(np.int64), matrix(asked["vector"])
    lines = np.random.default_rng(0).normal(size=(LINES, data.shape[1] + 1))
    rest = np.sqrt(np.maximum(longest**2 - (data**2).sum(axis=1), 0))
    places = lines[:, :-1] @ data.T + lines[:, -1:] * rest
    order = np.argsort(places, axis=1)
    places = np.take_along_axis(places, order, axis=1)
    # queries as long as the longest vector: their order of inner products stays the same
    sizes = np.sqrt((queries**2).sum(axis=1))
    centres = lines[:, :-1] @ (queries * (longest / sizes)[:, None]).T
    edges = [
        np.array([np.searchsorted(line, np.stack([c - r, c + r])) for line, c in zip(places, centres)])
        for r in [0, *(width * longest for width in WIDTHS)]
    ]
    rough = data.astype(np.float32)
    found = []
    for i, (query, vector) in enumerate(zip(names, queries)):
        scores = _collide([edge[:, :, i] for edge in edges], order, rough, vector, k, longest, sizes[i])
        scores[ids == query] = -np.inf
        at = np.flatnonzero(scores > -np.inf)
        if len(at) > k:
            least = np.partition(scores[at], -k)[-k]
            at = at[scores[at] >= least - 1e-5 * longest * sizes[i]]
        exact = (data[at] * vector).sum(axis=1)
        best = np.lexsort((ids[at], -exact))[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at[best]], "score": exact[best]}))
    return pd.concat(found)


def _collide(edges, order, rough, vector, k, longest, size) -> np.ndarray:
    """Single-precision inner products of a query with the vectors that collide often enough; minus infinity elsewhere.

    ``edges`` are the ends of its windows on every line, width by width.
    """
    n = len(rough)
    vector = vector.astype(np.float32)
    count, scores = np.zeros(n, np.int64), np.full(n, -np.inf, np.float32)
    best = np.full(k + 1, -np.inf, np.float32)  # one more than k, as the query may be among them
    for width, old, new in zip(WIDTHS, edges, edges[1:]):
        rings = [order[i, a:b] for i, (a, b) in enumerate(zip(new[:, 0], old[:, 0]))]
        rings += [order[i, a:b] for i, (a, b) in enumerate(zip(old[:, 1], new[:, 1]))]
        count += np.bincount(np.concatenate(rings), minlength=n)
        fresh = np.flatnonzero((count >= SHARE * LINES) & (scores == -np.inf))
        scores[fresh] = found = rough.take(fresh, axis=0) @ vector
        best = np.partition(np.concatenate([best, found[found > best.min()]]), -k - 1)[-k - 1 :]
        if best.min() > -np.inf:
            distance = math.sqrt(max(2 * longest**2 - 2 * float(best.min()) * longest / size, 1e-12))
            hit = math.erf(width * longest / distance / math.sqrt(2))
            if LINES * hit - MARGIN * math.sqrt(LINES * hit * (1 - hit)) >= SHARE * LINES:
                return scores
    return rough @ vector  # no width was enough
