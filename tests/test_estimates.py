"""Approximate and model-based jobs against exact or brute-force answers."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.functions import whole
from vitrine.operators import sketches
from vitrine.operators.cleaning import clean_shop_table
from vitrine.sources.tables import read_table


def cleaned(spark, base, name):
    return clean_shop_table(read_table(spark, base, name), name)


def test_distinct_carts_within_bound(spark, tables_dir):
    e = cleaned(spark, tables_dir("sf0.01"), "cart_entries")
    est = {r.product_id: r.est_carts for r in sketches.distinct_carts_per_product(e).collect()}
    exact = {
        r.product_id: r.n
        for r in e.where("p_order IS NOT NULL AND p_product IS NOT NULL")
        .groupBy(whole("p_product").alias("product_id"))
        .agg(F.countDistinct("p_order").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for pid, n in exact.items():
        assert est[pid] >= 1 and abs(est[pid] - n) <= 0.10 * n + 1


def test_quantiles_within_rank_bound(spark, tables_dir):
    c = cleaned(spark, tables_dir("sf0.01"), "carts")
    values = defaultdict(list)
    for r in c.where("p_totalprice IS NOT NULL").selectExpr(
        "date_format(createdTS, 'yyyy-MM') AS m", "p_totalprice AS v"
    ).collect():
        values[r.m].append(r.v)
    for r in sketches.cart_value_quantiles(c).collect():
        data = np.array(values[r.month])
        n = len(data)
        assert r.n_carts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in data
            assert (data < v).sum() <= q * n + 0.01 * n
            assert (data <= v).sum() >= q * n - 0.01 * n


def test_heavy_products_bounds(spark, tables_dir):
    e = cleaned(spark, tables_dir("sf0.01"), "cart_entries")
    counts = {
        r.p: r.n
        for r in e.where("p_product IS NOT NULL").groupBy(whole("p_product").alias("p")).count()
        .withColumnRenamed("count", "n").collect()
    }
    total = sum(counts.values())
    got = {r.product_id: r.est_lines for r in sketches.heavy_products(e).collect()}
    for p, n in counts.items():
        if n >= 0.01 * total:
            assert p in got
        if n < 0.005 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.005 * total


def _reference_forecast(rows, last, window=12):
    """The forecast computed directly in Python from the monthly counts."""
    totals = defaultdict(int)
    for r in rows:
        if r.month_no <= last:
            totals[r.month_no] += r.n
    same = [t for m, t in totals.items() if m % 12 == (last + 1) % 12]
    index = (np.mean(same) / np.mean(list(totals.values()))) if same else 1.0
    sums = defaultdict(int)
    for r in rows:
        if last - window < r.month_no <= last:
            sums[r.product_id] += r.n
    return {p: s / window * index for p, s in sums.items()}
