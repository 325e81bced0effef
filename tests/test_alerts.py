"""Names of staff among commission parties, checkout incidents and column profiles. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.functions import normalised_name
from vitrine.operators import carts, conflicts, integrity, privacy


def test_names_without_accents_case_and_spaces(spark):
    rows = spark.createDataFrame([("  JOSÉ\t da  Silva ",), ("josé DA silva",), ("Ǖber İ",), ("",), (None,)], "n string")
    assert [r[0] for r in rows.select(normalised_name("n")).collect()] == ["jose da silva", "jose da silva", "uber i", "", None]


def test_staff_match_with_at_most_one_slip(spark):
    pay = spark.createDataFrame(
        [("Tiago", "Ana B", Decimal(10)), ("TIAGO ", "x", Decimal(-3)), ("thiago", "Tiago", Decimal(5)), ("Tagoi", "", None), (None, "Ana", None)],
        "vendedor string, comprador string, amount decimal(20,4)",
    )
    staff = spark.createDataFrame([(1, "Thiago"), (2, "Tiago"), (3, "Tíago"), (4, "Anna"), (5, None), (6, " ")], "id long, nome string")
    got = {(r.party, r.employee_id): (r.edits, int(r.received), int(r.paid)) for r in conflicts.staff_among_parties(pay, staff).collect()}
    assert got == {
        ("tiago", 1): (1, 7, 5), ("tiago", 2): (0, 7, 5), ("tiago", 3): (0, 7, 5),
        ("thiago", 1): (0, 5, 0), ("thiago", 2): (1, 5, 0), ("thiago", 3): (1, 5, 0),
        ("ana", 4): (1, 0, 0),
    }


def test_incidents_stand_out_against_the_days_before(spark):
    start = datetime(2024, 1, 1, 12)
    per_day = {0: 30, 28: 3, 29: 10, 40: 12, 41: 12, 69: 9, 80: 10}
    rows = [(start + timedelta(days=d), 1, None, " Down " if d == 80 else None) for d, n in per_day.items() for _ in range(n)]
    got = carts.incident_days(spark.createDataFrame(rows, "createdTS timestamp_ntz, p_site long, p_paymentmode double, p_statusinfo string"))
    found = {(r.series_type, r.series_value, (r.day - start.date()).days): (r.n_carts, r.baseline) for r in got.collect()}
    # the first 28 days are not judged; 9 carts are too few
    assert found == {
        ("site", "1", 29): (10, 3 / 28), ("site", "1", 40): (12, 13 / 28), ("site", "1", 41): (12, 25 / 28),
        ("site", "1", 80): (10, 9 / 28), ("status", "down", 80): (10, 0.0),
    }


def test_profile_counts_values_as_stored(spark):
    rows = spark.createDataFrame([(0.0, "a"), (-0.0, "A"), (float("nan"), ""), (float("nan"), None), (None, None)], "x double, y string")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in integrity.column_profile({"t": rows, "none": rows.where(F.lit(False))}).collect()}
    assert got == {("t", "x"): (5, 1, 2, 2), ("t", "y"): (5, 2, 3, 1), ("none", "x"): (0, 0, 0, 0), ("none", "y"): (0, 0, 0, 0)}


def test_no_month_and_place_has_few_users(spark):
    address = "PK long, createdTS timestamp_ntz, modifiedTS timestamp_ntz, p_owner long, p_region long, p_postalcode string"
    codes = ["12345000", "12345999", "12344000", "12999999", "90000000", None]
    addresses = spark.createDataFrame([(i, None, None, 1, 1, code) for i, code in enumerate(codes)], address)
    month, at = datetime(2024, 1, 5), "PK long, createdTS timestamp_ntz, p_user long, p_deliveryaddress long, p_totalprice double"
    users = [(0, range(3)), (1, range(3, 6)), (2, [0, 0, 6, 6, 7, 8]), (3, range(10, 15)), (4, [20]), (5, [21, 22, 23]), (None, [24]), (0, [None])]
    rows = [(month, user, where, 1.0) for where, own in users for user in own]
    later = [(datetime(2024, 2, 1), user, 0, 1.0) for user in range(4)]  # too few in the whole month
    made = spark.createDataFrame([(i, *row) for i, row in enumerate(rows + later)], at)
    entries = spark.createDataFrame([(0, 7.0), (0, 3.0), (0, 7.0), (1, None)], "p_order long, p_product double")
    got = privacy.anonymous_carts(made, entries, addresses).collect()
    counts = {}
    for r in got:
        counts[r.month, r.place] = counts.get((r.month, r.place), 0) + 1
    # 12344 has four users and shares its shorter beginnings with nobody who is left; they join the rest without digits
    assert counts == {("2024-01", "12345"): 6, ("2024-01", "12999"): 5, ("2024-01", ""): 11}
    assert sorted(r.product_ids for r in got)[-1] == [3, 7] and got[0].__fields__ == ["month", "place", "product_ids", "cart_value"]
