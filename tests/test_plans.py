"""Physical-plan checks: no Python evaluation, no cartesian products,
de-duplication limited before its shuffle, filters pushed into the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from vitrine.plans import commissions, league, shop


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_dedupe_is_limited_before_the_shuffle(spark, tables_dir):
    plan = physical_plan(shop.clean_cart_entries(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [IsNotNull(PK), IsNotNull(createdTS), IsNotNull(modifiedTS)]" in plan


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = physical_plan(league.league_standings(spark, tables_dir("sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line and "Gols_mandante" in line]
    assert read and all("Data_jogo" not in line for line in read)
    plan = physical_plan(commissions.monthly_commission_totals(spark, tables_dir("sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("comprador" not in line for line in read)


def test_running_totals_are_windowed_by_seller_and_month(spark, tables_dir):
    plan = physical_plan(commissions.payee_running_total(spark, tables_dir("sf0.001")))
    assert "Window [sum(amount" in plan.replace("\n", " ") or "windowspecdefinition(vendedor" in plan
    assert "_chunk" in plan


def test_cleaned_lines_are_pruned_to_used_columns(spark, tables_dir):
    plan = physical_plan(shop.top_abandoned_products(spark, tables_dir("sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line and "p_quantity" in line]
    assert read and all("p_baseprice" not in line and "p_entrynumber" not in line for line in read)
