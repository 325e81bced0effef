"""Vector codes against a fit that compares every part with every entry. All vectors are made up."""

import math

import numpy as np
import pytest

from vitrine.llm.codes import compress

SCHEMA = "vec_id long, embedding array<float>, code string"


def plain(rows, parts, entries, rounds, scale):
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v, _ in rows if v is not None and None not in v and np.isfinite(v).all()]
    kept.sort()
    data = np.array([v for _, v in kept])
    split = np.array_split(data, parts, axis=1)
    books = [part[:entries].copy() for part in split]
    def assign():
        gaps = [((part[:, None] - book[None]) ** 2).sum(axis=2) for part, book in zip(split, books)]
        return [g.argmin(axis=1) for g in gaps], sum(g.min(axis=1) for g in gaps)
    for _ in range(rounds):
        codes, _ = assign()
        for part, book, code in zip(split, books, codes):
            for entry in set(code):
                book[entry] = np.floor(part[code == entry].sum(axis=0) / (code == entry).sum())
    codes, errors = assign()
    return sorted((i, tuple(int(c[j]) for c in codes), int(errors[j])) for j, (i, _) in enumerate(kept)), books


@pytest.mark.parametrize("rounds", [0, 1, 2, 5])
def test_same_as_full_comparison(spark, rounds):
    rng = np.random.default_rng(rounds)
    data = rng.normal(size=(700, 12)).round(1) / 4  # coarse values: many ties
    data[300:350] = data[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    rows += [rows[5], (900, None, None), (901, [float("inf")] * 12, "y"), (902, [None] * 12, "z"), (903, [0.0] * 12, None)]
    found, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=16, rounds=rounds, scale=64)
    want, expected_books = plain(rows, 4, 16, rounds, 64)
    assert sorted((r["row"]["vec_id"], tuple(r["code"]), r["error"]) for r in found.collect()) == want
    assert all((a == b).all() for a, b in zip(books, expected_books))


def test_odd_tables(spark):
    rows = [(1, [1.0, 2.0], None), (2, [1.0, 3.0], None), (3, [1.0], None), (None, [5e30, -5e30], "a")]
    found, books = compress(spark.createDataFrame(rows, SCHEMA), parts=2, entries=64)
    assert {r["row"]["vec_id"]: r["error"] for r in found.collect()} == {1: 0, 2: 0, None: 0}
    assert [book.shape for book in books] == [(3, 1), (3, 1)]
    assert compress(spark.createDataFrame([], SCHEMA))[0].collect() == []
    assert compress(spark.createDataFrame([(1, None, None)], SCHEMA))[0].collect() == []
