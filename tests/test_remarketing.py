"""Price drops, the contact list and the chance of returning, on made-up carts and on the test tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import remarketing
from vitrine.operators.cleaning import clean_shop_table
from vitrine.sources.tables import SCHEMAS, read_table

DAY = datetime(2023, 1, 1)


def cart(key, user, day, value=10.0):
    at = DAY + timedelta(days=day)
    return (key, at, at, f"c{key}", None, value, user, None, None, None, None, None, None)


def line(key, order, day, product, price):
    at = DAY + timedelta(days=day)
    return (key, at, at, order, 1, product, 1.0, price, price)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_price_drops(spark):
    carts = table(spark, "carts", [cart(1, 7, 0), cart(2, 7, 1), cart(3, 8, 2), cart(4, None, 3)])
    entries = table(spark, "cart_entries", [
        line(10, 1, 0, 5.0, 30.0),
        line(11, 2, 1, 5.0, 20.0),  # user 7 last saw 20
        line(12, 3, 2, 5.0, 15.0),  # user 8 saw 15, at the same time as the next line, which has the larger key
        line(13, 4, 2, 5.0, 12.0),
        line(14, 1, 0, 6.0, 9.0),  # nobody saw product 6 cheaper
        line(15, 99, 4, 6.0, 9.5),
        line(16, 1, 0, 7.0, 3.0),  # cheaper in a cart that does not exist
        line(17, 99, 1, 7.0, 2.0),
        line(18, 99, 9, 7.0, None),
    ])
    got = {(r.user_id, r.product_id): (r.cart_id, float(r.cart_price), float(r.current_price), r.priced_at) for r in remarketing.price_drops(carts, entries).collect()}
    assert got == {
        (7, 5): (2, 20.0, 12.0, DAY + timedelta(days=2)),
        (8, 5): (3, 15.0, 12.0, DAY + timedelta(days=2)),
        (7, 7): (1, 3.0, 2.0, DAY + timedelta(days=1)),
    }


def test_contact_list_joins_the_keys_of_one_person(spark):
    users = table(spark, "shop_users", [(1, DAY, DAY, " Ana@x.com", "a"), (2, DAY, DAY, "ana@X.com ", "b"), (3, DAY, DAY, "  ", "c"), (4, DAY, DAY, None, "d"), (5, DAY, DAY, "rui@x.com", "e")])
    carts = table(spark, "carts", [cart(10, 1, 0), cart(11, 2, 5, 7.5), cart(12, 1, 9), cart(13, 3, 9), cart(14, 4, 9), cart(15, 5, 1)])
    entries = table(spark, "cart_entries", [line(1, 10, 0, 5.0, 1.0), line(2, 11, 5, 9.0, 1.0), line(3, 11, 5, 8.0, 1.0), line(4, 11, 6, 9.0, 1.0), line(5, 13, 9, 1.0, 1.0), line(6, 15, 1, None, 1.0)])
    got = remarketing.contact_list(carts, entries, users).collect()
    # the latest cart has no products, the one of key 2 does; the others have no login or no product
    assert [(r.login, r.cart_id, r.user_id, float(r.cart_value), r.product_ids, r.n_carts) for r in got] == [("ana@x.com", 11, 2, 7.5, [8, 9], 3)]


def test_later_carts_change_no_earlier_signal(spark, tables_dir):
    carts = clean_shop_table(read_table(spark, tables_dir("sf0.001"), "carts"), "carts")
    middle = datetime(2022, 6, 1)
    known = ["cart_id", *remarketing.SIGNALS]
    everything = remarketing.return_signals(carts).where(F.col("createdTS") <= middle).select(known).collect()
    past_only = remarketing.return_signals(carts.where(F.col("createdTS") <= middle)).select(known).collect()
    assert len(everything) > 20 and sorted(everything) == sorted(past_only)


def ranked_right(rows) -> float:
    yes = np.array([r.probability for r in rows if r.returned])
    no = np.array([r.probability for r in rows if not r.returned])
    assert len(yes) >= 50 and len(no) >= 50
    return ((yes[:, None] > no).mean() + (yes[:, None] >= no).mean()) / 2


def test_returning_users_rank_higher(spark, tables_dir):
    carts = clean_shop_table(read_table(spark, tables_dir("sf0.01"), "carts"), "carts")
    rows = remarketing.return_propensity(carts).collect()
    assert all(0 <= r.probability <= 1 for r in rows)
    assert ranked_right(rows) >= 0.7
    moments = sorted((r.p_user, r.createdTS, r.PK) for r in carts.where("p_user IS NOT NULL").collect())
    end = max(at for _, at, _ in moments)
    week = timedelta(hours=168)
    want = {
        key: any(user == u and at < t <= at + week for u, t, _ in moments)
        for user, at, key in moments if end - timedelta(days=90) < at <= end - week
    }
    assert {r.cart_id: r.returned for r in rows} == want


@pytest.mark.parametrize("rows", [[], [(1, 5, 0), (2, 5, 200)], [(i, 5, i) for i in range(300)], [(i, i, i) for i in range(300)]])
def test_chance_is_defined_for_any_past(spark, rows):
    """No carts, no past, a past in which everyone returned, and one in which nobody did."""
    got = remarketing.return_propensity(table(spark, "carts", [cart(*r) for r in rows])).collect()
    assert all(0 <= r.probability <= 1 for r in got) and len(got) == sum(110 < r[2] - (rows[-1][2] - 200) <= 193 for r in rows)
