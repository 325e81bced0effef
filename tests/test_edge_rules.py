"""Rules at the edges: tables stored as folders, deep hierarchies, odd codes and logins. All rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from vitrine.operators import export, hierarchy, integrity
from vitrine.plans import commissions, league, shop, streams


@pytest.mark.parametrize(
    ("stream", "batch"),
    [
        (streams.cart_entries_incremental_load, shop.clean_cart_entries),
        (streams.daily_report_stream, shop.daily_abandonment_report),
        (streams.games_stream_standings, league.league_standings),
        (streams.commission_crossings_stream, commissions.payee_threshold_crossing),
    ],
)
def test_streams_read_tables_stored_as_folders(spark, tables_dir, scratch, stream, batch):
    source = tables_dir("sf0.001")
    for table in ("cart_entries", "carts", "games", "teams", "commissions"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    rows = stream(spark, scratch).count()
    assert rows == batch(spark, scratch).count() > 0


def test_long_reporting_chains(spark):
    chain = spark.range(1, 151).select(
        "id", F.lit("x").alias("nome"), F.lit(10).alias("salario"), F.when(F.col("id") > 1, F.col("id") - 1).alias("lider_id")
    )
    assert hierarchy.nearest_qualifying_boss(chain).count() == 150
    assert hierarchy.closure(chain).agg(F.max("depth")).first()[0] == 149


def test_postal_code_with_a_final_line_break(spark):
    rows = spark.createDataFrame([(1, "12345678\n"), (2, "12345-678")], "PK long, p_postalcode string")
    assert [r.status for r in integrity.postal_codes(rows).orderBy("address_id").collect()] == ["invalid", "ok"]


def test_logins_are_lowered_letter_by_letter(spark):
    rows = spark.createDataFrame([("ΟΔΟΣ ",), ("οδοσ",), ("\tİX",), ("AB",), (None,)], "p_uid string")
    assert [r[0] for r in rows.select(integrity.normalised_login()).collect()] == ["οδοσ", "οδοσ", "ix", "ab", None]


def test_compact_export_leaves_out_missing_values(spark):
    cart = "PK long, createdTS timestamp_ntz, p_totalprice double, p_guid string, p_paymentmode double, p_statusinfo string, p_name string, p_code string"
    carts = spark.createDataFrame([(1, None, 5.0, "g", None, "", None, "c"), (2, None, None, None, None, None, None, "d")], cart)
    lines = spark.createDataFrame(
        [(1, 1, 7.0, None, 2.5), (2, 1, None, None, None)], "PK long, p_order long, p_product double, p_quantity double, p_totalprice double"
    )
    first, second = export.cart_export(carts, lines, skip_nulls=True).orderBy("rank").collect()
    assert first.line1.split("|")[0] == "1" and first.line1.split("|")[2:5] == ["g", "", "c"]
    assert first.products_details.startswith("7|2.5") and first.products_details.endswith("\n")
    assert (second.line1, second.products_details) == ("2|d", "")


@pytest.mark.parametrize("seed", range(4))
def test_levels_and_circles_equal_a_plain_walk(spark, seed):
    """Random staff with long chains, roots, circles of several lengths, self-managers and missing managers."""
    rng = random.Random(seed)
    size = 300
    boss = {i: rng.choice([i - 1, i - 1, i - 1, i - 1, rng.randrange(size)]) for i in range(1, size)} | {0: None}
    boss |= {i: None for i in rng.sample(range(size), 3)} | {rng.randrange(size): 1000} | {(i := rng.randrange(size)): i}
    levels, circles = set(), set()
    for start in boss:
        at, seen = start, []
        while at in boss and at not in seen:
            seen.append(at)
            at = boss[at]
        levels.add((start, len(seen) - 1, seen[-1]) if at is None else (start, None, None))
        if at == start and len(seen) > 1:
            circles.add(start)
    staff = spark.createDataFrame([(i, "x", 1, b) for i, b in boss.items()] * 2, "id long, nome string, salario int, lider_id long")
    assert {tuple(r) for r in hierarchy.employee_level(staff).collect()} == levels
    found = hierarchy.anomalies(staff).collect()
    assert len(found) == len(set(found)) and {r.employee_id for r in found if r.kind == "cycle"} == circles


def test_versions_that_differ_only_in_where_a_value_is_missing(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, None, "a"), (1, None, "a"), (2, "a", "a"), (None, "a", "a"), (None, "a", "a")], "k long, a string, b string")
    assert [tuple(r) for r in integrity.duplicate_keys({"t": (rows, "k")}).collect()] == [("t", 1, 3, 2)]
