"""Per-cart rollups, the pipe-separated cart export and the enriched top lines.

Lines are aggregated per cart *before* they meet the carts (one row per
cart crosses the join instead of one per line).  When only the top ``n``
carts or lines are wanted and the ranking does not depend on the lines,
the top rows are chosen first and only their lines and lookups are read:
the lookup tables are semi-joined to the handful of keys, which Spark pushes
below their de-duplication, so they are scanned once and never shuffled whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import blank_if_null, money, money_text, whole, whole_text
from vitrine.session import checkpoint

def _joined(fields: Sequence[Column], skip_nulls: bool) -> Column:
    return F.concat_ws("|", *(fields if skip_nulls else [blank_if_null(c) for c in fields]))


def _line_aggregates(entries: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Per ``p_order``: total quantity, line count and the lines in entry key order."""
    line = F.struct(
        F.col("PK").alias("_k"),
        whole("p_product").alias("product_id"),
        whole("p_quantity").alias("quantity"),
        money("p_totalprice").alias("total"),
        _joined([whole_text("p_product"), whole_text("p_quantity"), money_text("p_totalprice")], skip_nulls).alias("text"),
    )
    return (
        entries.where(F.col("p_order").isNotNull())
        .groupBy("p_order")
        .agg(
            F.sum(whole("p_quantity")).alias("total_quantity"),
            F.count(F.lit(1)).alias("count_entries"),
            F.array_sort(F.collect_list(line)).alias("_lines"),
        )
    )


def cart_rollup(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per cart: ``cart_id, total_quantity, count_entries, entries``.

    ``entries`` lists (product_id, quantity, total) per line in entry key
    order; all three measures are NULL for a cart without lines.
    """
    agg = _line_aggregates(entries)
    lines = F.transform(
        "_lines",
        lambda x: F.struct(
            x["product_id"].alias("product_id"),
            x["quantity"].alias("quantity"),
            x["total"].alias("total"),
        ),
    )
    return (
        carts.select(F.col("PK").alias("cart_id"))
        .join(agg, F.col("cart_id") == F.col("p_order"), "left")
        .select("cart_id", "total_quantity", "count_entries", lines.alias("entries"))
    )


def _records(carts: DataFrame, entries: DataFrame, skip_nulls: bool) -> DataFrame:
    """Export records of ``carts``: ``PK, p_totalprice, line1, products_details``."""
    agg = _line_aggregates(entries, skip_nulls)
    fields = [
        F.col("PK").cast("string"),
        F.date_format("createdTS", "yyyy-MM-dd HH:mm:ss"),
        money_text("p_totalprice"),
        F.col("p_guid"),
        whole_text("p_paymentmode"),
        F.col("p_statusinfo"),
        F.col("p_name"),
        F.col("p_code"),
        F.col("total_quantity").cast("string"),
        F.col("count_entries").cast("string"),
    ]
    details = F.coalesce(F.array_join(F.transform("_lines", lambda x: x["text"]), "\n"), F.lit(""))
    return carts.join(agg, carts["PK"] == agg["p_order"], "left").select(
        "PK",
        "p_totalprice",
        _joined(fields, skip_nulls).alias("line1"),
        details.alias("products_details"),
    )


def _ranked(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    # at most n rows reach this window
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def lines_of(entries: DataFrame, carts: DataFrame, clean_lines: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Cleaned lines of a few ``carts``, cleaning only the line versions that can matter.

    ``entries`` are raw line versions.  A line key counts if any of its
    versions names one of the carts; all versions of those keys are then
    cleaned together (a newer version may have moved to another cart), and
    the surviving lines of the carts are kept.  Both filters are semi-joins
    against small key sets, so the full line table is only scanned.
    """
    keys = carts.select(F.col("PK").alias("_cart"))
    touching = entries.join(keys, F.col("p_order") == F.col("_cart"), "left_semi").select(
        F.col("PK").alias("_line")
    )
    versions = entries.join(touching, F.col("PK") == F.col("_line"), "left_semi")
    return clean_lines(versions).join(keys, F.col("p_order") == F.col("_cart"), "left_semi")


def cart_export(
    carts: DataFrame,
    entries: DataFrame,
    n: int = 50,
    order: str = "total",
    clean_lines: Callable[[DataFrame], DataFrame] | None = None,
    skip_nulls: bool = False,
) -> DataFrame:
    """The top ``n`` carts as export records: ``rank, line1, products_details``.

    ``order="total"`` ranks by the cart total (highest first, NULL last,
    ties by smaller key) and reads lines only for the chosen carts; pass raw
    line versions with ``clean_lines`` to clean only those lines.
    ``order="text"`` ranks by the line-detail text, as the shop's original
    export did, which needs the records of every cart.
    With ``skip_nulls``, NULL values take up no field instead of an empty one.
    """
    if order == "total":
        by = [F.col("p_totalprice").desc_nulls_last(), F.col("PK").asc()]
        chosen = checkpoint(carts.orderBy(*by).limit(n))
        if clean_lines is not None:
            wanted = lines_of(entries, chosen, clean_lines)
        else:
            wanted = entries.join(chosen.select(F.col("PK").alias("_cart")),
                                  F.col("p_order") == F.col("_cart"), "left_semi")
        recs = _records(chosen, wanted, skip_nulls)
    elif order == "text":
        by = [F.col("products_details").desc(), F.col("PK").asc()]
        if clean_lines is not None:
            entries = clean_lines(entries)
        recs = _records(carts, entries, skip_nulls)
    else:
        raise ValueError(f"order must be 'total' or 'text', not {order!r}")
    return _ranked(recs, by, n).select(
        F.col("rank").cast("int"), "line1", "products_details"
    )


def export_text(records: DataFrame) -> DataFrame:
    """One text value per record: its header line, a newline and its lines."""
    return records.orderBy("rank").select(
        F.concat("line1", F.lit("\n"), "products_details").alias("value")
    )


def enriched_top_entries(
    carts: DataFrame,
    entries: DataFrame,
    users: DataFrame,
    payment_modes: DataFrame,
    payment_infos: DataFrame,
    addresses: DataFrame,
    sites: DataFrame,
    n: int = 50,
    clean_lookup: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """The ``n`` cart lines of highest line value, with user, payment, site and address data.

    Every cart is paired with each of its lines, or once without a line.
    Ranking uses the raw line value (NULL last), then cart and line keys.
    The ``n`` chosen rows are materialised once; each lookup table is then
    filtered to the keys they reference before it is cleaned (pass raw
    lookup tables and ``clean_lookup(frame, table_name)``), so a lookup
    table is scanned but never shuffled or sorted whole.
    """
    lines = entries.select(
        F.col("p_order"),
        F.col("PK").alias("entry_id"),
        F.col("p_totalprice").alias("_line_value"),
        F.col("p_quantity"),
    )
    pairs = carts.select(
        F.col("PK").alias("cart_id"),
        F.col("createdTS").alias("created_ts"),
        "p_user",
        whole("p_paymentmode").alias("_mode"),
        "p_paymentinfo",
        "p_deliveryaddress",
        "p_site",
    ).join(lines, F.col("cart_id") == F.col("p_order"), "left")
    order = [
        F.col("_line_value").desc_nulls_last(),
        F.col("cart_id").asc(),
        F.col("entry_id").asc_nulls_first(),
    ]
    top = checkpoint(_ranked(pairs, order, n))
    cleaner = clean_lookup or (lambda frame, name: frame)

    def look(frame: DataFrame, name: str, key: str, ref: str, cols: dict[str, str]) -> DataFrame:
        needed = top.select(F.col(ref).alias("_need")).where("_need IS NOT NULL").distinct()
        few = frame.join(needed, frame[key] == needed["_need"], "left_semi")
        return cleaner(few, name).select(
            F.col(key).alias(f"_{ref}_key"), *[F.col(src).alias(dst) for src, dst in cols.items()]
        )

    out = top
    for frame, name, key, ref, cols in (
        (users, "shop_users", "PK", "p_user", {"p_uid": "user_uid"}),
        (payment_modes, "payment_modes", "PK", "_mode", {"p_code": "payment_code"}),
        (payment_infos, "payment_infos", "PK", "p_paymentinfo", {"p_installments": "installments"}),
        (addresses, "addresses", "PK", "p_deliveryaddress", {"p_postalcode": "postal_code"}),
        (sites, "sites", "ITEMPK", "p_site", {"p_name": "site_name"}),
    ):
        small = look(frame, name, key, ref, cols)
        out = out.join(small, out[ref] == small[f"_{ref}_key"], "left")
    return out.select(
        F.col("rank").cast("int"),
        "cart_id",
        "created_ts",
        "entry_id",
        money("_line_value").alias("entry_total"),
        "user_uid",
        "payment_code",
        "installments",
        "site_name",
        "postal_code",
        whole("p_quantity").alias("quantity"),
    )
