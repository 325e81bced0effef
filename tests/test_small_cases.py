"""Small hand-checked cases: league, payments, hierarchy and a cart fixture.

The league, payment and staff rows are well-known worked examples with known
answers; the cart rows are made up, with expected values worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from vitrine.operators import carts, export, hierarchy, league
from vitrine.operators.cleaning import clean_shop_table
from vitrine.sources.tables import SCHEMAS

T = dt.datetime


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


# ---------------------------------------------------------------- league

TEAMS = [(10, "Financeiro"), (20, "Marketing"), (30, "Logística"), (40, "TI"), (50, "Dados")]
GAMES = [
    (1, 30, 20, 1, 0, T(2022, 3, 1)),
    (2, 10, 20, 1, 2, T(2022, 3, 2)),
    (3, 20, 50, 2, 2, T(2022, 3, 3)),
    (4, 10, 30, 1, 0, T(2022, 3, 4)),
    (5, 30, 50, 0, 1, T(2022, 3, 5)),
]


def test_match_points(spark):
    got = league.match_points(frame(spark, "games", GAMES)).select("Jogo_id", "home_points", "away_points")
    assert sorted(map(tuple, got.collect())) == [(1, 3, 0), (2, 0, 3), (3, 1, 1), (4, 3, 0), (5, 0, 3)]


def test_standings_order_and_idle_team(spark):
    teams, games = frame(spark, "teams", TEAMS), frame(spark, "games", GAMES)
    table = [tuple(r) for r in league.standings(teams, games).collect()]
    assert table == [(20, "Marketing", 4), (50, "Dados", 4), (10, "Financeiro", 3), (30, "Logística", 3)]
    everyone = [tuple(r) for r in league.standings(teams, games, include_idle=True).collect()]
    assert everyone[-1] == (40, "TI", 0)


def test_standings_edge_rows(spark):
    teams = frame(spark, "teams", TEAMS)
    games = frame(
        spark,
        "games",
        [
            (1, 10, 10, 2, 1, T(2022, 1, 1)),  # a team playing itself gets both sides
            (2, 20, 99, 3, 0, T(2022, 1, 2)),  # unknown away team adds nothing
            (3, 30, 40, None, 1, None),  # missing score: 0 to both, still a match
            (3, 30, 40, None, 1, None),  # re-sent row counts once
        ],
    )
    table = {r.team_id: r.points for r in league.standings(teams, games).collect()}
    assert table == {10: 3, 20: 3, 30: 0, 40: 0}


def test_goal_difference_law(spark):
    rows = league.goal_difference_table(frame(spark, "teams", TEAMS), frame(spark, "games", GAMES)).collect()
    for r in rows:
        assert r.played == r.won + r.drawn + r.lost
        assert r.goal_difference == r.goals_for - r.goals_against
    assert {r.team_id: r.points for r in rows}[20] == 4


def test_form_and_head_to_head(spark):
    teams, games = frame(spark, "teams", TEAMS), frame(spark, "games", GAMES)
    form = {r.team_id: (r.form, r.points_last5) for r in league.recent_form(teams, games).collect()}
    assert form[30] == ("WLL", 3)
    assert form[20] == ("LWD", 4)
    h2h = {(r.team_a, r.team_b): r for r in league.head_to_head(teams, games).collect()}
    assert h2h[(20, 50)].draws == 1 and h2h[(20, 50)].goals_a == 2
    for r in h2h.values():
        assert r.matches == r.wins_a + r.wins_b + r.draws


# -------------------------------------------------------------- payments

PAYMENTS = [
    (1, "Leonardo", "Bruno", "2000-01-01", 200.0),
    (2, "Leonardo", "Matheus", "2003-09-27", 1024.0),
    (3, "Leonardo", "Lucas", "2006-06-26", 512.0),
    (4, "Marcos", "Lucas", "2020-12-17", 100.0),
    (5, "Marcos", "Lucas", "2002-03-22", 10.0),
    (6, "Cinthia", "Lucas", "2021-03-20", 500.0),
    (7, "Mateus", "Bruno", "2007-06-02", 400.0),
    (8, "Mateus", "Bruno", "2006-06-26", 400.0),
    (9, "Mateus", "Bruno", "2015-06-26", 200.0),
]


# ------------------------------------------------------------- hierarchy

STAFF = [
    (10, "Leonardo", 4500, 20),
    (20, "Marcos", 10000, None),
    (30, "Wilian", 1501, 50),
    (40, "Helen", 1500, 50),
    (50, "Bruno", 3000, 10),
    (60, "Cinthia", 2000, 70),
    (70, "Mateus", 1500, 10),
]


def test_closure_and_bosses(spark):
    emp = frame(spark, "employees", STAFF)
    pairs = hierarchy.closure(emp)
    got = sorted((r.employee_id, r.ancestor_id, r.depth) for r in pairs.collect())
    assert len(got) == 14
    assert [(a, d) for e, a, d in got if e == 40] == [(10, 2), (20, 3), (50, 1)]
    smallest = {r.employee_id: r.boss_id for r in hierarchy.smallest_id_qualifying_boss(emp).collect()}
    assert smallest == {10: 20, 20: None, 30: 10, 40: 10, 50: 20, 60: 10, 70: 10}
    nearest = {r.employee_id: r.boss_id for r in hierarchy.nearest_qualifying_boss(emp).collect()}
    assert nearest[40] == 50 and nearest[30] == 10
    managers = {r.employee_id: r.manager for r in hierarchy.direct_manager(emp).collect()}
    assert managers == {10: "Marcos", 20: None, 30: "Bruno", 40: "Bruno", 50: "Leonardo", 60: "Mateus", 70: "Leonardo"}


def test_broken_reporting_lines(spark):
    emp = frame(
        spark,
        "employees",
        [
            (1, "a", 100, 2), (2, "b", 200, 1),  # two people managing each other
            (3, "c", 100, 3),  # self-manager
            (4, "d", 100, 99),  # manager not in the table
            (5, "e", 50, 4),  # below a missing manager
            (6, "f", 10, None), (7, "g", 20, 6), (7, "g", 20, 6),  # repeated row
        ],
    )
    pairs = {(r.employee_id, r.ancestor_id): r.depth for r in hierarchy.closure(emp).collect()}
    assert pairs[(1, 1)] == 2 and pairs[(2, 2)] == 2 and pairs[(3, 3)] == 1
    assert pairs[(4, 99)] == 1 and pairs[(5, 99)] == 2
    kinds = sorted((r.employee_id, r.kind) for r in hierarchy.anomalies(emp).collect())
    assert kinds == [(1, "cycle"), (2, "cycle"), (3, "self_manager"), (4, "missing_manager")]
    levels = {r.employee_id: (r.level, r.root_id) for r in hierarchy.employee_level(emp).collect()}
    assert levels[6] == (0, 6) and levels[7] == (1, 6) and levels[1] == (None, None) and levels[5] == (None, None)
    span = {r.employee_id: (r.direct_reports, r.total_reports, r.reports_salary)
            for r in hierarchy.span_and_cost(emp).collect()}
    assert span[6] == (1, 1, 20) and span[4] == (1, 1, 50) and span[1] == (1, 1, 200)
    inversions = {r.employee_id for r in hierarchy.salary_inversions(emp).collect()}
    assert inversions == {2, 7}


def test_chain_depth_limit(spark):
    chain = [(i, f"e{i}", 100, i + 1 if i < 101 else None) for i in range(0, 102)]
    emp = frame(spark, "employees", chain)
    with pytest.raises(hierarchy.HierarchyTooDeep):
        hierarchy.closure(emp, max_depth=100)
    ok = frame(spark, "employees", chain[1:])  # 100 levels exactly
    assert hierarchy.closure(ok, max_depth=100).agg({"depth": "max"}).first()[0] == 100


def test_closure_equals_parent_walk(spark):
    import random

    rng = random.Random(7)
    # random manager links over 60 ids, with cycles, self-links and missing ids
    rows = [(i, None, 1, rng.choice([None, *range(0, 70)]) if i else None) for i in range(60)]
    parent = {i: m for i, _, _, m in rows}
    got = {(r.employee_id, r.ancestor_id, r.depth) for r in hierarchy.closure(frame(spark, "employees", rows)).collect()}
    assert got == walk_all(parent)


def walk_all(parent):
    """Brute-force walk: follow managers until NULL, a missing id or a repeat."""
    out = set()
    for e in parent:
        visited_ids, node, depth = {e}, parent[e], 1
        firsts = {}
        while node is not None:
            firsts.setdefault(node, depth)
            if node in visited_ids or node not in parent:
                break
            visited_ids.add(node)
            node, depth = parent[node], depth + 1
        out |= {(e, a, d) for a, d in firsts.items()}
    return out


# ------------------------------------------------------------- cart fixture

def _cart(pk, ts, total, address):
    return (pk, ts, ts, f"c{pk}", f"g{pk}", total, 1, address, 1.0, 1, 1, None, None)


CARTS = [
    _cart(1, T(2021, 1, 5, 10), 90.0, 100),
    _cart(2, T(2021, 1, 5, 18), 1000.0, 101),
    _cart(3, T(2021, 3, 2, 9), 250.0, 100),
    _cart(4, T(2022, 1, 10, 12), 40.0, None),
    _cart(5, T(2022, 1, 11, 8), 0.0, 101),
]
_CART_TS = {c[0]: c[1] for c in CARTS}
LINES = [
    (11, 1, 7, 2, 0.0), (12, 1, 9, 1, 0.0),
    (13, 2, 7, 4, 1200.5), (14, 2, 7, 1, 0.0), (15, 2, 8, 1, 0.125),
    (16, 3, 7, 1, 100.0), (17, 3, 9, 2, 150.0),
    (18, 4, 7, 3, 40.0), (19, 4, None, 1, 5.0),
]
ENTRIES = [
    (pk, _CART_TS[cart], _CART_TS[cart], cart, n, None if prod is None else float(prod), float(q), 1.0, total)
    for n, (pk, cart, prod, q, total) in enumerate(LINES)
]


@pytest.fixture
def shop(spark):
    c = clean_shop_table(frame(spark, "carts", CARTS), "carts")
    e = clean_shop_table(frame(spark, "cart_entries", ENTRIES), "cart_entries")
    return c, e


def test_rollup_and_export(shop):
    c, e = shop
    roll = {r.cart_id: (r.total_quantity, r.count_entries) for r in export.cart_rollup(c, e).collect()}
    assert roll == {1: (3, 2), 2: (6, 3), 3: (3, 2), 4: (4, 2), 5: (None, None)}
    by_total = export.cart_export(c, e, n=2, order="total").collect()
    assert [r.line1.split("|")[0] for r in by_total] == ["2", "3"]
    assert by_total[0].products_details.split("\n") == ["7|4|1200.5000", "7|1|0.0000", "8|1|0.1250"]
    assert all(len(r.line1.split("|")) == 10 for r in by_total)
    by_text = export.cart_export(c, e, n=2, order="text").collect()
    assert [r.line1.split("|")[0] for r in by_text] == ["2", "4"]
