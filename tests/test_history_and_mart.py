"""The cart history and the reporting mart: what must hold of every row, and reruns."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vitrine.operators import history
from vitrine.operators.cleaning import clean_shop_table
from vitrine.plans import publish
from vitrine.sources.tables import read_raw, read_table

T = datetime(2022, 5, 1)


def test_versions_of_made_up_rows(spark):
    rows = [
        (1, T, "a"), (1, T, "a"), (1, T, "b"), (1, T + timedelta(microseconds=1), "b"), (1, T + timedelta(days=2), None),
        (1, T + timedelta(days=2), None), (2, T, "x"), (None, T, "x"), (3, None, "x"),
    ]
    made = history.version_history(spark.createDataFrame(rows, "k long, at timestamp_ntz, v string"), "k", "at")
    got = sorted((r.k, r.v or "", r.version, r.valid_to) for r in made.collect())
    assert got == [
        (1, "", 3, None), (1, "a", 1, T + timedelta(microseconds=1)), (1, "b", 1, T + timedelta(microseconds=1)),
        (1, "b", 2, T + timedelta(days=2)), (2, "x", 1, None),
    ]
    then = history.valid_at(made, T + timedelta(days=1), "at").collect()
    assert sorted((r.k, r.v) for r in then) == [(1, "b"), (2, "x")]


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_history_has_no_gap_and_ends_in_the_current_carts(spark, tables_dir, scratch, table_set):
    base = tables_dir(table_set)
    load = lambda: publish.publish_cart_history(spark, base, "history_test.carts", f"{scratch}/history_test.db")
    first = load().collect()
    assert_same_rows(load().collect(), first, "rerun")
    periods = {}
    for r in first:
        periods.setdefault(r.PK, set()).add((r.modifiedTS, r.valid_to))
    for own in periods.values():
        own = sorted(own)
        assert [end for _, end in own] == [start for start, _ in own[1:]] + [None]
    current = clean_shop_table(read_table(spark, base, "carts"), "carts")
    assert {r.PK for r in first if r.valid_to is None} == {r.PK for r in current.select("PK").collect()}
    spark.sql("DROP SCHEMA history_test CASCADE")


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_every_fact_finds_its_dimensions(spark, tables_dir, scratch, table_set):
    base = tables_dir(table_set)
    first = publish.publish_cart_mart(spark, base, "mart_test", f"{scratch}/mart_test.db").count()
    facts = publish.publish_cart_mart(spark, base, "mart_test")
    carts, entries = (clean_shop_table(read_raw(spark, base, name), name) for name in ("carts", "cart_entries"))
    lines = entries.join(carts.select(F.col("PK").alias("cart")), F.col("p_order") == F.col("cart"), "left_semi")
    assert first == facts.count() == facts.select("entry_id").distinct().count() == lines.count()
    for name, (source, key, member) in publish.MART_DIMENSIONS.items():
        rows = spark.table(f"mart_test.{name}")
        assert rows.count() == rows.select(member).distinct().count() == clean_shop_table(read_table(spark, base, source), source).count() + 1
        unknown = rows.where(F.col(member) == -1).collect()
        assert len(unknown) == 1 and [x for x in unknown[0] if x is not None] == [-1]
        assert facts.join(rows, member, "left_anti").count() == 0
        assert 0 < facts.where(F.col(member) == -1).count() < facts.count() or name in ("sites", "payment_modes")
    spark.sql("DROP SCHEMA mart_test CASCADE")
