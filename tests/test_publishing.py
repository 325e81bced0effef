"""Writers and publishing jobs: round trips, reruns and table profiles."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vitrine.operators import export
from vitrine.operators.cleaning import clean_shop_table, prefix_columns, stamp
from vitrine.plans import publish
from vitrine.plans.shop import export_abandoned_carts
from vitrine.sources import catalog
from vitrine.sources.tables import SCHEMAS, read_delimited, read_table


def test_key_append_is_idempotent(spark, tables_dir, scratch):
    games = read_table(spark, tables_dir("odd"), "games")
    path = f"{scratch}/games"
    first = catalog.append_new_keys_at(spark, games, path, "Jogo_id").collect()
    again = catalog.append_new_keys_at(spark, games, path, "Jogo_id").collect()
    assert_same_rows(again, first, "rerun")
    ids = [r.Jogo_id for r in first]
    assert len(ids) == len(set(ids)) and None not in ids


def test_append_completes_a_partial_store(spark, tables_dir, scratch):
    games = read_table(spark, tables_dir("sf0.001"), "games")
    path = f"{scratch}/games"
    # a run that stopped after storing only some keys
    catalog.write_path(games.where("Jogo_id % 3 = 0").dropDuplicates(["Jogo_id"]), path)
    stored = catalog.append_new_keys_at(spark, games, path, "Jogo_id")
    assert stored.count() == stored.select("Jogo_id").distinct().count() == games.select("Jogo_id").distinct().count()


def test_text_export_round_trip(spark, tables_dir, scratch):
    base = tables_dir("sf0.01")
    path = f"{scratch}/export"
    records = export_abandoned_carts(spark, base, path).collect()
    files = glob.glob(os.path.join(path, "part-*"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text == "".join(f"{r.line1}\n{r.products_details}\n" for r in sorted(records, key=lambda r: r.rank))
    for r in records:
        fields = r.line1.split("|")
        assert len(fields) == 10
        lines = [x for x in r.products_details.split("\n") if x]
        assert fields[9] == (str(len(lines)) if lines else "")
        if lines:
            assert int(fields[8]) == sum(int(x.split("|")[1]) for x in lines if x.split("|")[1])
    totals = [float(r.line1.split("|")[2]) for r in sorted(records, key=lambda r: r.rank)]
    assert totals == sorted(totals, reverse=True)


def test_silver_load_counts_add_up(spark, tables_dir, scratch):
    base = tables_dir("odd")
    stats = publish.load_shop_silver(spark, base, namespace="silver_test", location=f"{scratch}/silver.db").collect()
    assert len(stats) == 8
    for r in stats:
        assert r.rows_read == r.rows_dropped_null + r.rows_dropped_duplicate + r.rows_written
        assert r.rows_written == spark.table(f"silver_test.{r.table_name}").count()
    stamped = spark.table("silver_test.carts").select("load_timestamp").distinct().count()
    assert stamped == 1
    again = publish.load_shop_silver(spark, base, namespace="silver_test").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, stats))


def test_table_profile(spark, tables_dir):
    base = tables_dir("sf0.01")
    row = catalog.table_detail(read_table(spark, base, "carts")).first()
    assert row.n_rows == read_table(spark, base, "carts").count()
    assert row.n_columns == 13 and row.n_files >= 1
    assert row.size_bytes == os.path.getsize(os.path.join(base, "carts.parquet"))


def test_register_and_replace_tables(spark, tables_dir, scratch):
    teams = read_table(spark, tables_dir("sf0.001"), "teams")
    catalog.ensure_namespace(spark, "vt_league", f"{scratch}/vt_league.db")
    catalog.save_table(teams, "vt_league.teams")
    catalog.save_table(teams, "vt_league.teams")
    assert spark.table("vt_league.teams").count() == teams.count()
    catalog.write_path(teams, f"{scratch}/teams_files")
    registered = catalog.register_table(spark, "vt_league.teams_ext", f"{scratch}/teams_files", schema=SCHEMAS["teams"])
    assert registered.count() == teams.count()
    catalog.recreate_table(spark, teams.limit(3), "vt_league.small")
    catalog.recreate_table(spark, teams.limit(2), "vt_league.small")
    assert spark.table("vt_league.small").count() == 2


def test_delimited_reader_and_helpers(spark, scratch):
    path = f"{scratch}/regions.csv"
    # made-up rows with a quoted pipe, accents and a malformed timestamp
    with open(path, "w", encoding="utf-8") as out:
        out.write('PK|p_isocodeshort|p_name|createdTS\n')
        out.write('1|SP|"São|Paulo"|2021-01-01 10:00:00\n')
        out.write('2|PR|Paraná|not a time\n')
    df = read_delimited(spark, path, schema="PK bigint, p_isocodeshort string, p_name string, createdTS timestamp_ntz")
    rows = sorted(df.collect())
    assert rows[0].p_name == "São|Paulo" and rows[1].createdTS is None
    inferred = read_delimited(spark, path)
    assert dict(inferred.dtypes)["PK"] == "int"
    renamed = prefix_columns(df, "r_", ["PK", "absent"])
    assert renamed.columns[0] == "r_PK" and "absent" not in renamed.columns
    stamped = stamp(df, at=None).select(F.countDistinct("load_timestamp")).first()[0]
    assert stamped == 1


def test_export_orders(spark, tables_dir):
    base = tables_dir("odd")
    c = clean_shop_table(read_table(spark, base, "carts"), "carts")
    e = clean_shop_table(read_table(spark, base, "cart_entries"), "cart_entries")
    by_text = export.cart_export(c, e, n=50, order="text").collect()
    details = [r.products_details for r in sorted(by_text, key=lambda r: r.rank)]
    assert [d.encode("utf-8") for d in details] == sorted((d.encode("utf-8") for d in details), reverse=True)


def test_append_to_a_named_table(spark, tables_dir, scratch):
    games = read_table(spark, tables_dir("odd"), "games")
    catalog.ensure_namespace(spark, "vt_store", f"{scratch}/vt_store.db")
    catalog.write_path(games.limit(0), f"{scratch}/stored_games")
    catalog.register_table(spark, "vt_store.games", f"{scratch}/stored_games", schema=SCHEMAS["games"])
    catalog.append_new_keys(spark, games, "vt_store.games", "Jogo_id")
    catalog.append_new_keys(spark, games, "vt_store.games", "Jogo_id")
    stored = spark.table("vt_store.games")
    want = games.where("Jogo_id IS NOT NULL").select("Jogo_id").distinct().count()
    assert stored.count() == stored.select("Jogo_id").distinct().count() == want
