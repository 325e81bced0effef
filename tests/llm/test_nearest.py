"""Neighbours found against all inner products. All vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, k):
    kept = {(i, tuple(v)) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    ids, data = np.array([i for i, _ in kept]), np.array([v for _, v in kept], np.float32).astype(float)
    result = {}
    for i, v in zip(ids, data):
        if i % 20 == 0:
            scores = (data * v).sum(axis=1)
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            result[int(i)] = [(int(ids[j]), scores[j]) for j in best]
    return result


def test_recall_and_order(spark):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(3000, 24)) * rng.choice([0.5, 1, 2], size=(3000, 1))
    data[7] = data[40]
    data[9] = data[40]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    rows += [rows[20], (None, [1.0] * 24, None), (20_000, None, None), (20_020, [0.0] * 24, None), (20_040, [float("nan")] * 24, None), (20_060, [None] * 24, None)]
    expected = exact(rows, 20)
    found = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert found.keys() == expected.keys()
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.93 * sum(map(len, expected.values()))
    assert all(len(found[q]) == 20 and found[q] == sorted(found[q], key=lambda x: (-x[1], x[0])) for q in found)


def test_few_candidates_and_empty_table(spark):
    rows = [(20, [1.0, 0.0], None), (1, [2.0, 1.0], None), (2, [2.0, 5.0], None), (40, [1.0, 1.0, 1.0], None)]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(20, 1, 1, 2.0), (20, 2, 2, 2.0)]
    assert nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []
