"""Largest inner products against all of them. All vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import top_scores as module
from vitrine.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, k, scale):
    kept = {(i, tuple(math.floor(scale * float(np.float32(x))) for x in v)) for i, v, _ in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()}
    return {
        (i, rank, j, score)
        for i, v in kept if i % 10 == 0
        for rank, (score, j) in enumerate(sorted(((-sum(a * b for a, b in zip(v, w)), j) for j, w in kept if j != i and len(w) == len(v)))[:k], 1)
        for score in [-score]
    }


@pytest.mark.parametrize("vectors, queries", [(1 << 13, 1 << 13), (100, 7)])
def test_same_as_all_products(spark, monkeypatch, vectors, queries):
    monkeypatch.setattr(module, "VECTORS", vectors)
    monkeypatch.setattr(module, "QUERIES", queries)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8)) * 3
    data = (centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8)) / 5).round(1)
    data[100:200] = data[40]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    rows += [rows[20], (None, [1.0] * 8, None), (2000, None, None), (2010, [0.0] * 8, None), (2020, [float("nan")] * 8, None), (2030, [None] * 8, None), (2040, [1.0, 2.0], None), (2041, [3.0, -1.0], None)]
    got = [tuple(r) for r in top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=10, scale=8).collect()]
    want = exact(rows, 10, 8)
    assert len(got) == len(want) and set(got) == want


def test_blocks_are_skipped():
    """Far groups of vectors are never scored."""
    rng = np.random.default_rng(1)
    centres = np.eye(8) * 100
    data = (np.repeat(centres, 64, axis=0) + rng.integers(0, 3, (512, 8))).astype(float)
    starts = np.arange(0, 512, 64)
    highs, lows = np.maximum.reduceat(data, starts), np.minimum.reduceat(data, starts)
    query = centres[3]
    bound = np.maximum(query, 0) @ highs.T + np.minimum(query, 0) @ lows.T
    far = data.copy()
    far[np.argsort(-bound)[4:][:, None] * 64 + np.arange(64)] = np.nan  # would spoil the result if read
    names, scores = module._best(np.arange(512), far, starts, -1, query, bound, 10)
    assert set(names // 64) == {3} and not np.isnan(scores).any()


def test_large_values_and_empty_table(spark):
    rows = [(10, [60000.0, 1.0], None), (1, [60000.0, -1.0], None), (2, [59999.0, 1.0], None)]
    got = top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 10, k=5, scale=1024).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(10, 1, 1, 61440000**2 - 1024**2), (10, 2, 2, 61440000 * 61438976 + 1024**2)]
    assert top_scores(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 10).collect() == []
