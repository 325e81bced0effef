"""Property tests on generated rows (all rows here are generated for the tests)."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from vitrine.operators import carts, league
from vitrine.operators.cleaning import clean_shop_table
from vitrine.sources.tables import SCHEMAS

FEW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
DAY = dt.datetime(2022, 1, 1)

timestamps = st.one_of(st.none(), st.integers(0, 5).map(lambda h: DAY + dt.timedelta(hours=h)))
entry_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 6)),  # PK, few keys so versions collide
        timestamps,
        timestamps,
        st.one_of(st.none(), st.integers(1, 4)),  # cart
        st.one_of(st.none(), st.integers(1, 5).map(float)),  # product
        st.integers(0, 3).map(float),  # quantity
        st.sampled_from([0.0, 1.5, 10.0]),  # line value
    ),
    max_size=25,
)


def entries_frame(spark, rows):
    return spark.createDataFrame(
        [(pk, c, m, o, 0, p, q, 1.0, t) for pk, c, m, o, p, q, t in rows], SCHEMAS["cart_entries"]
    )


@FEW
@given(rows=entry_rows)
def test_cleaning_is_idempotent(spark, rows):
    once = clean_shop_table(entries_frame(spark, rows), "cart_entries")
    twice = clean_shop_table(once, "cart_entries")
    first = once.collect()
    assert_same_rows(twice.collect(), first, "clean twice")
    keys = [r.PK for r in first]
    assert len(keys) == len(set(keys)) and None not in keys


goals = st.one_of(st.none(), st.integers(0, 3))
match_rows = st.lists(st.tuples(st.integers(1, 5), st.integers(1, 6), goals, goals), max_size=20)


@FEW
@given(rows=match_rows)
def test_league_points_law(spark, rows):
    teams = spark.createDataFrame([(t, f"team {t}") for t in range(1, 6)], SCHEMAS["teams"])
    games = spark.createDataFrame(
        [(i, h, a, gh, ga, DAY) for i, (h, a, gh, ga) in enumerate(rows)], SCHEMAS["games"]
    )
    table = {r.team_id: r.points for r in league.standings(teams, games).collect()}

    def side(gf, ga):
        return 0 if gf is None or ga is None else (3 if gf > ga else 1 if gf == ga else 0)

    # each side counts for its own team when that team is known (away ids go up to 6)
    want: dict[int, int] = {}
    for h, a, gh, ga in rows:
        want[h] = want.get(h, 0) + side(gh, ga)
        if a <= 5:
            want[a] = want.get(a, 0) + side(ga, gh)
    assert table == want
    # the law over matches between known teams: 3 per decisive match, 2 per draw
    both_known = [(gh, ga) for _, a, gh, ga in rows if a <= 5]
    law = sum(0 if gh is None or ga is None else (2 if gh == ga else 3) for gh, ga in both_known)
    scored = league.match_points(games).where("Time_visitante <= 5")
    assert law == sum(r.home_points + r.away_points for r in scored.collect())


amounts = st.lists(
    st.tuples(st.sampled_from(["A", "B", "c"]), st.one_of(st.none(), st.integers(-200, 900))), max_size=15
)


@FEW
@given(rows=entry_rows, parts=st.integers(1, 7))
def test_report_does_not_depend_on_partitioning(spark, rows, parts):
    e = entries_frame(spark, rows)
    cart_rows = [(c, DAY + dt.timedelta(days=c), DAY, "x", "g", 1.0, 1, 1, 1.0, 1, 1, None, None) for c in range(1, 5)]
    c = clean_shop_table(spark.createDataFrame(cart_rows, SCHEMAS["carts"]), "carts")
    base = carts.daily_report(carts.cart_entry_join(c, clean_shop_table(e, "cart_entries"))).collect()
    shuffled = carts.daily_report(
        carts.cart_entry_join(c.repartition(parts), clean_shop_table(e.repartition(parts), "cart_entries"))
    ).collect()
    assert_same_rows(shuffled, base, "repartitioned")
