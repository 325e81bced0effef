"""Exact search for the largest inner products, block by block.

Vectors are laid out so that similar ones are neighbours, and cut into blocks.
A block's largest and smallest value of each component bound the score of all
its vectors.  Each query goes through the blocks by falling bound and stops
as soon as no block can hold one of its best any more.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.vectors import finite, whole_numbers
from vitrine.session import materialize

#: Vectors in a block.
BLOCK = 64
#: Vectors, and queries, that meet in one task.
VECTORS, QUERIES = 1 << 13, 1 << 13


def top_scores(
    vectors: DataFrame, queries: Column, *, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the largest inner product.

    Components count as ``floor(scale * x)``, so scores are whole numbers and
    exact.  ``queries`` tells which rows are queries; a query does not find
    itself.  Ties go to the smaller id.  Rows without an id and vectors that
    are null or have null or non-finite components take no part; vectors of
    different lengths do not meet.  Rows that repeat with the same id and
    vector count once.  An empty table gives an empty result.
    """
    clean, sizes = materialize(
        vectors.where(finite(vector_col) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), whole_numbers(vector_col, scale).alias("numbers"), F.coalesce(queries, F.lit(False)).alias("asks"))
        .dropDuplicates(["id", "numbers"]),
        F.count("*").alias("vectors"), F.count_if("asks").alias("queries"),
    )
    groups, parts = math.ceil(sizes["vectors"] / VECTORS) or 1, math.ceil(sizes["queries"] / QUERIES) or 1

    def deal(own: int, other: int, first: str, second: str) -> list[Column]:
        return [F.pmod(F.xxhash64("id"), F.lit(own)).alias(first), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(second)]

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for _, same in rows.groupby(rows["numbers"].map(len)):
            asks = same["asks"].to_numpy(bool)
            if asks.any() and not asks.all():
                found.append(_search(same[~asks], same[asks], k))
        return pd.concat(found)

    # every group of vectors meets every group of queries once
    stored = clean.select("id", "numbers", F.lit(False).alias("asks"), *deal(groups, parts, "group", "part"))
    asked = clean.where("asks").select("id", "numbers", "asks", *deal(parts, groups, "part", "group"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        stored.unionByName(asked)
        .groupBy("group", "part")
        .applyInPandas(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(stored: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` of some vectors for each of some queries."""
    data, wanted = (np.array(x["numbers"].tolist(), np.int64) for x in (stored, asked))
    most = int(np.abs(data).max(initial=0)) * int(np.abs(wanted).max(initial=0)) * data.shape[1]
    if most < 1 << 53:  # doubles are exact up to there, and faster
        data, wanted = data.astype(float), wanted.astype(float)
    order = _neighbours_first(data)
    ids, data = stored["id"].to_numpy(np.int64)[order], data[order]
    starts = np.arange(0, len(data), BLOCK)
    highs, lows = np.maximum.reduceat(data, starts), np.minimum.reduceat(data, starts)
    bounds = np.maximum(wanted, 0) @ highs.T + np.minimum(wanted, 0) @ lows.T
    found = []
    for query, vector, bound in zip(asked["id"].to_numpy(np.int64), wanted, bounds):
        names, scores = _best(ids, data, starts, query, vector, bound, k)
        found.append(pd.DataFrame({"query_id": query, "vec_id": names, "score": scores.astype(np.int64)}))
    return pd.concat(found)


def _best(ids, data, starts, query, vector, bound, k) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of a query's best ``k`` vectors, best first."""
    order = np.argsort(-bound)
    names, scores = ids[:0], data[:0, 0] if data.shape[1] else np.zeros(0)
    done, step, least = 0, 4, None
    while done < len(order):
        blocks = order[done : done + step]
        if least is not None:
            blocks = blocks[bound[blocks] >= least]  # equal scores may still win by their id
            if not len(blocks):
                break
        at = (starts[blocks][:, None] + np.arange(BLOCK)).ravel()
        at = at[at < len(data)]
        at = at[ids[at] != query]
        names, scores = np.concatenate([names, ids[at]]), np.concatenate([scores, data[at] @ vector])
        if len(scores) > k:
            least = np.partition(scores, -k)[-k]
            names, scores = names[scores >= least], scores[scores >= least]
        elif len(scores) == k:
            least = scores.min()
        done, step = done + step, 2 * step
    best = np.lexsort((names, -scores))[:k]
    return names[best], scores[best]


def _neighbours_first(data: np.ndarray) -> np.ndarray:
    """An order of the rows that puts those nearest to the same one of some rows beside each other."""
    some = data[:: math.isqrt(len(data)) or 1].astype(np.float32)
    near = data.astype(np.float32) @ some.T - (some**2).sum(axis=1) / 2
    return np.argsort(near.argmax(axis=1), kind="stable")
