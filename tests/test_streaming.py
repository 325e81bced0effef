"""Streaming jobs: a run stopped part-way and restarted gives the batch result.

Each test splits a raw table into arrival-ordered files, streams the first
files, stops, adds the rest plus a re-sent copy of an earlier file, restarts
from the same checkpoint and compares with the batch job on the whole table.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tests.compare import assert_same_rows
from tests.conftest import duck
from vitrine.operators import carts as cart_ops
from vitrine.operators import league
from vitrine.operators.cleaning import clean_shop_table
from vitrine.plans.streams import CART_REMINDERS_STREAM_SQL
from vitrine.sources.tables import SCHEMAS, read_table
from vitrine.streaming import jobs
from vitrine.streaming.visits import cart_visits_from_stream, merged_visits


def split_files(src_dir: str, table: str, out_dir: str, parts: int, reverse: bool = False) -> list[str]:
    """Write ``table`` as ``parts`` files (arrival order = row order) and return their paths."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if reverse:
        data = data.take(list(range(data.num_rows - 1, -1, -1)))
    step = -(-data.num_rows // parts)
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part_{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def arrive(paths: list[str], folder: str, table: str, names: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for path, name in zip(paths, names):
        with open(path, "rb") as src, open(os.path.join(folder, f"{table}_{name}.parquet"), "wb") as dst:
            dst.write(src.read())


def staged_run(spark, tables_dir, scratch, table, run, reverse=False):
    """Stream half the files, stop, add the rest and a re-sent file, restart; return both results."""
    base = tables_dir("sf0.001")
    parts = split_files(base, table, f"{scratch}/parts", 4, reverse=reverse)
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    arrive(parts[:2], landing, table, ["000", "001"])
    run(jobs.table_stream(spark, landing, table, max_files=1), store, ckpt).collect()
    arrive(parts[2:] + parts[1:2], landing, table, ["002", "003", "resent"])
    return base, run(jobs.table_stream(spark, landing, table, max_files=1), store, ckpt).collect()


def test_incremental_entries_survive_restart(spark, tables_dir, scratch):
    def run(stream, store, ckpt):
        return jobs.load_entries_incrementally(spark, stream, store, ckpt)

    base, got = staged_run(spark, tables_dir, scratch, "cart_entries", run)
    want = clean_shop_table(read_table(spark, base, "cart_entries"), "cart_entries").collect()
    assert_same_rows(got, want, "incremental entries")


def test_daily_report_stream_matches_batch(spark, tables_dir, scratch):
    base = tables_dir("sf0.001")
    carts = clean_shop_table(read_table(spark, base, "carts"), "carts")

    def run(stream, store, ckpt):
        return jobs.daily_report_from_stream(spark, stream, carts, store, ckpt)

    _, got = staged_run(spark, tables_dir, scratch, "cart_entries", run)
    entries = clean_shop_table(read_table(spark, base, "cart_entries"), "cart_entries")
    want = cart_ops.daily_report(cart_ops.cart_entry_join(carts, entries)).collect()
    assert_same_rows(got, want, "daily report stream")


def test_standings_stream_counts_each_match_once(spark, tables_dir, scratch):
    base = tables_dir("sf0.001")
    teams = read_table(spark, base, "teams")

    def run(stream, store, ckpt):
        return jobs.standings_from_stream(spark, stream, teams, store, ckpt)

    _, got = staged_run(spark, tables_dir, scratch, "games", run)
    want = league.standings(teams, read_table(spark, base, "games")).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_repeated_compaction_is_safe(spark, scratch):
    from vitrine.streaming.keyed_log import KeyedLog

    schema = spark.createDataFrame([], "k bigint, v bigint, ts bigint").schema
    log = KeyedLog(f"{scratch}/log", schema, "k", ("ts",))
    # made-up versions: key 1 changes in batch 1, key 2 only exists in batch 0
    log.write(spark.createDataFrame([(1, 10, 1), (2, 20, 1)], schema), 0)
    log.write(spark.createDataFrame([(1, 11, 2)], schema), 1)
    log.compact(spark, 1)
    log.compact(spark, 1)  # a replayed batch compacts again
    log.write(spark.createDataFrame([(1, 9, 0), (3, 30, 5)], schema), 2)  # an older version arrives late
    assert sorted(map(tuple, log.latest(spark).collect())) == [(1, 11, 2), (2, 20, 1), (3, 30, 5)]
    assert sorted(map(tuple, log.latest(spark, before_batch=2).collect())) == [(1, 11, 2), (2, 20, 1)]


def test_cart_visits_are_corrected_by_late_lines(spark, tables_dir, scratch):
    def run(stream, store, ckpt):
        return cart_visits_from_stream(spark, stream, store, ckpt, compact_every=3)

    # reversed arrival: most visits grow backwards, and some are joined
    base, got = staged_run(spark, tables_dir, scratch, "cart_entries", run, reverse=True)
    want = duck(base).execute(CART_REMINDERS_STREAM_SQL).fetchall()
    assert_same_rows(got, want, "cart visits")


def test_cart_visits_are_logged_once_and_need_no_state_per_cart(spark, tables_dir, scratch):
    base = tables_dir("sf0.001")
    paths = split_files(base, "cart_entries", f"{scratch}/parts", 1)
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    arrive(paths * 2, landing, "cart_entries", ["000", "resent"])
    got = cart_visits_from_stream(spark, jobs.table_stream(spark, landing, "cart_entries", max_files=1), store, ckpt)
    assert_same_rows(got.collect(), duck(base).execute(CART_REMINDERS_STREAM_SQL).fetchall(), "cart visits")
    assert not os.path.exists(f"{ckpt}/state")
    logged = spark.read.parquet(f"{store}/visits")
    assert logged.count() == logged.select("cart_id").distinct().count() > 0


def test_visits_join_only_below_the_quiet_time():
    spans = [(50, 50, frozenset("c")), (0, 10, frozenset("a")), (20, 20, frozenset("b"))]
    assert merged_visits(spans, 10) == [(0, 10, {"a"}), (20, 20, {"b"}), (50, 50, {"c"})]
    assert merged_visits(spans, 11) == [(0, 20, {"a", "b"}), (50, 50, {"c"})]
    late = merged_visits(merged_visits(spans, 11) + [(35, 35, frozenset("a"))], 16)
    assert late == [(0, 50, {"a", "b", "c"})]


def test_renamed_team_keeps_its_points(spark, scratch):
    # made-up matches: the team is renamed between two runs
    schema = SCHEMAS["games"]
    first = spark.createDataFrame([(1, 1, 2, 3, 0, None)], schema)
    second = spark.createDataFrame([(2, 2, 1, 1, 1, None)], schema)
    first.coalesce(1).write.parquet(f"{scratch}/in/games_0.parquet")
    run = lambda teams: jobs.standings_from_stream(
        spark, jobs.table_stream(spark, f"{scratch}/in", "games"), spark.createDataFrame(teams, "Time_id long, Time_nome string"), f"{scratch}/s", f"{scratch}/c"
    ).collect()
    assert [tuple(r) for r in run([(1, "Old"), (2, "B")])] == [(1, "Old", 3), (2, "B", 0)]
    second.coalesce(1).write.parquet(f"{scratch}/in/games_1.parquet")
    assert [tuple(r) for r in run([(1, "New"), (2, "B")])] == [(1, "New", 4), (2, "B", 1)]
