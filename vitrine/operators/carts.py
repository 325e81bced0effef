"""Abandoned-cart questions and reports over cleaned carts and cart lines.

Inputs are the cleaned ``carts`` and ``cart_entries`` tables (see
``operators.cleaning``) and, for the regional questions, cleaned addresses
and state regions.  Every carts-with-lines job joins lines to carts on
``p_order = PK`` once; grouping then uses Spark's partial aggregation, so the
product that sits on a tenth of all lines is pre-aggregated on the map side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import (
    money,
    month_index,
    month_text,
    normalised_text,
    thousands_half_even,
    thousands_half_up,
    whole,
    whole_text,
)
from vitrine.operators.cleaning import prefix_columns

ENTRY_CLASHES = ("PK", "createdTS", "modifiedTS", "p_totalprice")


def cart_entry_join(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Each line beside its cart; lines without a cart drop out.

    Line columns that clash with cart columns get the prefix ``entries_``.
    """
    lines = prefix_columns(entries, "entries_", ENTRY_CLASHES)
    joined = carts.join(lines, carts["PK"] == lines["p_order"], "inner")
    return joined.select(*carts.columns, *lines.columns)


def abandoned_lines(entries: DataFrame, abandoned: Column | None = None) -> DataFrame:
    """Lines counted as abandoned: by default those with value exactly 0."""
    cond = abandoned if abandoned is not None else F.col("p_totalprice") == 0
    return entries.where(cond)


def top_abandoned_products(entries: DataFrame, abandoned: Column | None = None) -> DataFrame:
    """Quantity on abandoned lines per product, largest first.

    ``product_id, total_quantity``; a NULL product forms its own group.
    """
    lines = abandoned_lines(entries, abandoned)
    return (
        lines.groupBy(whole("p_product").alias("product_id"))
        .agg(F.sum(whole("p_quantity")).alias("total_quantity"))
        .orderBy(F.col("total_quantity").desc_nulls_last(), F.col("product_id").asc_nulls_last())
    )


def _monthly_line_counts(joined: DataFrame) -> DataFrame:
    return joined.groupBy(
        whole("p_product").alias("product_id"),
        month_index("createdTS").alias("month_no"),
        month_text("createdTS").alias("month"),
    ).agg(F.count(F.lit(1)).alias("n"))


def abandonment_increase(joined: DataFrame, gaps: str = "skip") -> DataFrame:
    """Product-months whose line count rose over an earlier month.

    ``gaps="skip"`` compares with the product's previous month that has
    lines (0 before the first); ``gaps="zero"`` compares with the preceding
    calendar month, taking 0 when that month has no lines.
    Output ``product_id, month, increase``.
    """
    counts = _monthly_line_counts(joined)
    w = Window.partitionBy("product_id").orderBy("month_no")
    prev_n = F.lag("n").over(w)
    if gaps == "skip":
        before = F.coalesce(prev_n, F.lit(0))
    elif gaps == "zero":
        prev_no = F.lag("month_no").over(w)
        before = F.when(prev_no == F.col("month_no") - 1, prev_n).otherwise(F.lit(0))
    else:
        raise ValueError(f"gaps must be 'skip' or 'zero', not {gaps!r}")
    return (
        counts.withColumn("increase", F.col("n") - before)
        .where(F.col("increase") > 0)
        .select("product_id", "month", "increase")
        .orderBy(F.col("product_id").asc_nulls_first(), "month")
    )


def product_launch_month(entries: DataFrame) -> DataFrame:
    """Each product's first month (by the line's own creation time) and its activity then.

    Counts are taken per product and month with partial aggregation, then
    the earliest month is picked per product; no window ever holds all
    lines of a product.  Output ``product_id, first_month, n_entries, n_carts``.
    """
    per_month = (
        entries.where(F.col("p_product").isNotNull())
        .groupBy(
            whole("p_product").alias("product_id"),
            month_index("createdTS").alias("month_no"),
            month_text("createdTS").alias("first_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.countDistinct("p_order").alias("n_carts"),
        )
    )
    w = Window.partitionBy("product_id").orderBy("month_no")
    return (
        per_month.withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("product_id", "first_month", "n_entries", "n_carts")
        .orderBy(F.col("n_entries").desc(), F.col("product_id").asc())
    )


def carts_with_state(carts: DataFrame, addresses: DataFrame, regions: DataFrame) -> DataFrame:
    """Carts beside the state code of their delivery address; unmatched carts drop out."""
    addr = addresses.select(F.col("PK").alias("_addr"), F.col("p_region").alias("_region"))
    reg = regions.select(F.col("PK").alias("_reg"), F.col("p_isocodeshort").alias("region_code"))
    return (
        carts.join(addr, carts["p_deliveryaddress"] == addr["_addr"], "inner")
        .join(reg, F.col("_region") == reg["_reg"], "inner")
        .drop("_addr", "_region", "_reg")
    )


def abandonment_by_state(carts: DataFrame, addresses: DataFrame, regions: DataFrame) -> DataFrame:
    """Carts per state of the delivery address, largest first: ``region_code, n_carts``."""
    return (
        carts_with_state(carts, addresses, regions)
        .groupBy("region_code")
        .agg(F.count(F.lit(1)).alias("n_carts"))
        .orderBy(F.col("n_carts").desc(), "region_code")
    )


def abandonment_by_state_month(carts: DataFrame, addresses: DataFrame, regions: DataFrame) -> DataFrame:
    """Carts and their value per delivery state and month."""
    return (
        carts_with_state(carts, addresses, regions)
        .groupBy("region_code", month_text("createdTS").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_carts"),
            F.sum(money("p_totalprice")).alias("cart_value"),
        )
    )


def _report_measures(cart_key: str, total: str) -> list[Column]:
    return [
        F.countDistinct(cart_key).alias("abandoned_carts"),
        F.sum(whole("p_quantity")).alias("items_abandoned"),
        F.sum(money(total)).alias("_unbilled"),
    ]


def monthly_report(joined: DataFrame, by_year: bool = False) -> DataFrame:
    """Per cart month and product: distinct carts, items and unbilled value.

    ``by_year=False`` merges the same month of different years (month
    number 1-12); ``by_year=True`` keeps ``yyyy-MM`` months apart.  The value
    is summed exactly, rounded half up and written like ``1,240.50``.  Groups
    with any NULL output are dropped.
    """
    month = month_text("createdTS") if by_year else F.month("createdTS")
    return (
        joined.groupBy(month.alias("month"), whole("p_product").alias("product_id"))
        .agg(*_report_measures("PK", "entries_p_totalprice"))
        .withColumn("unbilled_value", thousands_half_up("_unbilled"))
        .drop("_unbilled")
        .dropna(how="any")
    )


def daily_report(joined: DataFrame) -> DataFrame:
    """Per cart creation date: distinct carts, items and unbilled value (ties to even).

    NULL measures are kept.  Output ``date, abandoned_carts, items_abandoned,
    unbilled_value``.
    """
    return (
        joined.groupBy(F.to_date("createdTS").alias("date"))
        .agg(*_report_measures("PK", "entries_p_totalprice"))
        .withColumn("unbilled_value", thousands_half_even("_unbilled"))
        .drop("_unbilled")
    )


def value_by_site(joined: DataFrame) -> DataFrame:
    """Carts, lines and unbilled line value per shop site of the cart."""
    return joined.groupBy(F.col("p_site").alias("site_id")).agg(
        F.countDistinct("PK").alias("n_carts"),
        F.count(F.lit(1)).alias("n_entries"),
        F.sum(money("entries_p_totalprice")).alias("unbilled_value"),
    )


def carts_by_lookup(
    carts: DataFrame,
    lookup: DataFrame,
    cart_ref: Column,
    lookup_key: str,
    value: str,
    alias: str,
) -> DataFrame:
    """Carts and their value grouped by one attribute of a lookup table.

    Carts whose reference is NULL or unmatched form the NULL group.
    """
    look = lookup.select(F.col(lookup_key).alias("_lk"), F.col(value).alias(alias))
    return (
        carts.select(cart_ref.alias("_ref"), "p_totalprice")
        .join(look, F.col("_ref") == F.col("_lk"), "left")
        .groupBy(alias)
        .agg(
            F.count(F.lit(1)).alias("n_carts"),
            F.sum(money("p_totalprice")).alias("cart_value"),
        )
    )


def installment_profile(carts: DataFrame, payment_infos: DataFrame) -> DataFrame:
    """Carts and their value by the number of installments of their payment info."""
    return carts_by_lookup(
        carts, payment_infos, F.col("p_paymentinfo"), "PK", "p_installments", "installments"
    )


def payment_mode_breakdown(carts: DataFrame, payment_modes: DataFrame) -> DataFrame:
    """Carts and their value by payment mode code."""
    return carts_by_lookup(
        carts, payment_modes, whole("p_paymentmode"), "PK", "p_code", "payment_code"
    )


def user_abandonment_summary(carts: DataFrame) -> DataFrame:
    """Per user: carts, first and last cart time and their total value."""
    return (
        carts.where(F.col("p_user").isNotNull())
        .groupBy(F.col("p_user").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("n_carts"),
            F.min("createdTS").alias("first_cart_at"),
            F.max("createdTS").alias("last_cart_at"),
            F.sum(money("p_totalprice")).alias("cart_value"),
        )
    )


def top_products_per_state(
    carts: DataFrame,
    entries: DataFrame,
    addresses: DataFrame,
    regions: DataFrame,
    n: int = 5,
) -> DataFrame:
    """The ``n`` products in the most carts within each delivery state.

    Distinct carts are counted per (state, product) with partial
    aggregation; the per-state ranking then sees one row per product, and
    the ``rank <= n`` filter runs as a group limit before the shuffle.
    """
    located = carts_with_state(carts, addresses, regions).select(
        F.col("PK").alias("_cart"), "region_code"
    )
    lines = entries.where(F.col("p_product").isNotNull()).select(
        "p_order", whole("p_product").alias("product_id")
    )
    counts = (
        located.join(lines, F.col("_cart") == F.col("p_order"), "inner")
        .groupBy("region_code", "product_id")
        .agg(F.countDistinct("_cart").alias("n_carts"))
    )
    w = Window.partitionBy("region_code").orderBy(F.col("n_carts").desc(), F.col("product_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("region_code", "rank", "product_id", "n_carts")
    )


def hourly_profile(carts: DataFrame) -> DataFrame:
    """Carts by weekday (1 = Monday) and hour of creation, with their share of all carts.

    The share divides by a total over the at most 168 (weekday, hour) rows,
    so that window holds a bounded number of rows.
    """
    counts = carts.groupBy(
        (F.weekday("createdTS") + 1).alias("weekday"),
        F.hour("createdTS").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_carts"))
    everything = Window.partitionBy()
    return counts.withColumn(
        "share", F.col("n_carts") / F.sum("n_carts").over(everything)
    )


def basket_size_profile(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Carts per cart month, site and number of distinct products, with their average line count.

    Lines are counted per cart first (one row per cart crosses the join);
    carts without lines have size 0.  Output ``month, site_id,
    basket_size, n_carts, avg_lines``.
    """
    per_cart = (
        entries.where(F.col("p_order").isNotNull())
        .groupBy(F.col("p_order").alias("_cart"))
        .agg(
            F.countDistinct(whole("p_product")).alias("_products"),
            F.count(F.lit(1)).alias("_lines"),
        )
    )
    return (
        carts.select("PK", "createdTS", "p_site")
        .join(per_cart, F.col("PK") == F.col("_cart"), "left")
        .groupBy(
            month_text("createdTS").alias("month"),
            F.col("p_site").alias("site_id"),
            F.coalesce("_products", F.lit(0).cast("bigint")).alias("basket_size"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_carts"),
            F.avg(F.coalesce("_lines", F.lit(0).cast("bigint"))).alias("avg_lines"),
        )
    )


def recovery_rate(carts: DataFrame, hours: int = 168) -> DataFrame:
    """Per month, the share of users with a cart that a later one follows within ``hours``.

    Returns ``month, n_users, recovered_users, recovery_rate``.  Carts created
    at the same moment count as one; carts without a user are left out.
    """
    moments = carts.where(F.col("p_user").isNotNull()).select("p_user", "createdTS").distinct()
    following = F.lead("createdTS").over(Window.partitionBy("p_user").orderBy("createdTS"))
    soon = following <= F.col("createdTS") + F.expr(f"INTERVAL {hours} HOURS")
    return (
        moments.select("p_user", month_text("createdTS").alias("month"), F.coalesce(soon, F.lit(False)).alias("_soon"))
        .groupBy("month", "p_user")
        .agg(F.max("_soon").alias("_soon"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_users"), F.count_if("_soon").alias("recovered_users"))
        .withColumn("recovery_rate", F.col("recovered_users") / F.col("n_users"))
    )


def incident_days(carts: DataFrame, least: int = 10, factor: int = 3, days: int = 28) -> DataFrame:
    """Days on which the carts of one site, payment mode or status message jumped.

    Returns ``series_type, series_value, day, n_carts, baseline`` for days
    with at least ``least`` carts and ``factor`` times the mean of the
    ``days`` before, where days without carts count as 0.  The first ``days``
    of the whole table are not judged.  Carts are counted per series and day
    first, so a window sees one row a day, however many carts a site has.
    """
    values = {
        "site": F.col("p_site").cast("string"),
        "payment_mode": whole_text("p_paymentmode"),
        "status": normalised_text("p_statusinfo"),
    }
    series = F.array(*[F.struct(F.lit(k).alias("series_type"), v.alias("series_value")) for k, v in values.items()])
    daily = (
        carts.select(F.to_date("createdTS").alias("day"), F.inline(series))
        .where("series_value <> ''")
        .groupBy("series_type", "series_value", "day")
        .agg(F.count(F.lit(1)).alias("n_carts"))
    )
    before = Window.partitionBy("series_type", "series_value").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    first = carts.select(F.to_date(F.min("createdTS"))).scalar()
    return (
        daily.withColumn("_before", F.coalesce(F.sum("n_carts").over(before), F.lit(0)))
        .where((F.col("n_carts") >= least) & (F.col("n_carts") * days >= factor * F.col("_before")))
        .where(F.col("day") >= F.date_add(first, days))
        .withColumn("baseline", F.col("_before") / days)
        .drop("_before")
    )
