"""A star schema of abandoned cart lines: dimensions with a row for unknown members, and the facts that point to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import money, whole

#: Key of the row that stands for a missing or unmatched reference.
UNKNOWN = -1


def dimension(cleaned: DataFrame, key: str, name: str) -> DataFrame:
    """A cleaned lookup table with its ``key`` as ``name``, and one more row: key -1, all else NULL."""
    rows = cleaned.withColumnRenamed(key, name)
    missing = cleaned.sparkSession.range(1).select(
        *[(F.lit(UNKNOWN) if c == name else F.lit(None)).cast(t).alias(c) for c, t in rows.dtypes]
    )
    return rows.unionByName(missing)


def _resolved(rows: DataFrame, reference: str, members: DataFrame, name: str, *more: str) -> DataFrame:
    """Replace ``reference`` by ``name``: the same key if ``members`` has it, else -1; ``more`` are taken along."""
    known = members.where(F.col(name) != UNKNOWN).select(F.col(name), *more)
    return rows.join(known, F.col(reference) == F.col(name), "left").withColumn(
        name, F.coalesce(name, F.lit(UNKNOWN).cast("bigint"))
    ).drop(reference)


def cart_line_facts(
    carts: DataFrame,
    entries: DataFrame,
    payment_infos: DataFrame,
    users: DataFrame,
    addresses: DataFrame,
    regions: DataFrame,
    payment_modes: DataFrame,
    sites: DataFrame,
) -> DataFrame:
    """One row per cleaned line of a cleaned cart, with keys that are all found in the dimensions.

    ``users`` to ``sites`` are dimensions (see ``dimension``) keyed by
    ``user_id``, ``address_id``, ``region_id``, ``payment_mode_id`` and
    ``site_id``.  References are resolved once per cart, before the carts
    meet their many lines.
    """
    resolved = carts.select(
        F.col("PK").alias("cart_id"),
        F.to_date("createdTS").alias("cart_date"),
        F.col("p_user").alias("_user"),
        F.col("p_deliveryaddress").alias("_address"),
        whole("p_paymentmode").alias("_mode"),
        F.col("p_site").alias("_site"),
        F.col("p_paymentinfo").alias("_info"),
    )
    resolved = _resolved(resolved, "_user", users, "user_id")
    resolved = _resolved(resolved, "_address", addresses, "address_id", F.col("p_region").alias("_region"))
    resolved = _resolved(resolved, "_region", regions, "region_id")
    resolved = _resolved(resolved, "_mode", payment_modes, "payment_mode_id")
    resolved = _resolved(resolved, "_site", sites, "site_id")
    chosen = payment_infos.select(F.col("PK").alias("_paid"), F.col("p_installments").alias("installments"))
    resolved = resolved.join(chosen, F.col("_info") == F.col("_paid"), "left")
    lines = entries.select(
        F.col("PK").alias("entry_id"),
        F.col("p_order").alias("_order"),
        whole("p_product").alias("product_id"),
        whole("p_quantity").alias("quantity"),
        money("p_totalprice").alias("line_value"),
    )
    return lines.join(resolved, F.col("_order") == F.col("cart_id")).select(
        "entry_id", "cart_id", "cart_date", "product_id", "user_id", "address_id", "region_id",
        "payment_mode_id", "site_id", "installments", "quantity", "line_value",
    )
