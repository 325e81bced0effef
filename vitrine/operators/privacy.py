"""Carts to hand outside the company: places so coarse that nobody can be singled out by month and place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import money, month_text, whole
from vitrine.operators.integrity import postal_codes
from vitrine.session import checkpoint


def anonymous_carts(carts: DataFrame, entries: DataFrame, addresses: DataFrame, k: int = 5, digits: int = 5) -> DataFrame:
    """``month, place, product_ids, cart_value`` for each cart that at least ``k`` users of its month and place hide.

    A place is the beginning of the delivery postal code: as many of its
    first ``digits`` digits as leave the carts that have no place yet in a
    group of ``k`` users or more.  The last round has no digits and also takes
    the carts without a code.  Carts left over after it are withheld, and so
    are carts without a user.
    """
    codes = postal_codes(addresses).select(F.col("address_id").alias("_address"), F.col("postal_code").alias("_code"))
    rest = carts.where("p_user IS NOT NULL").select(
        F.col("PK").alias("_cart"),
        F.col("p_user").alias("_user"),
        F.col("p_deliveryaddress").alias("_at"),
        month_text("createdTS").alias("month"),
        money("p_totalprice").alias("cart_value"),
    )
    rest = rest.join(codes, F.col("_at") == F.col("_address"), "left").drop("_at", "_address")
    placed = []
    for length in range(digits, -1, -1):
        rest = rest.withColumn("_start", F.left("_code", F.lit(length)) if length else F.lit(""))
        groups = (
            rest.where("_start IS NOT NULL")
            .groupBy("month", "_start")
            .agg(F.countDistinct("_user").alias("_users"))
            .where(F.col("_users") >= k)
            .select("month", "_start", F.col("_start").alias("place"))
        )
        # each round depends twice on the one before, so it is written down
        marked = checkpoint(rest.join(groups, ["month", "_start"], "left").drop("_start"))
        placed.append(marked.where("place IS NOT NULL").select("_cart", "month", "place", "cart_value"))
        rest = marked.where("place IS NULL").drop("place")
    products = (
        entries.select(F.col("p_order").alias("_cart"), whole("p_product").alias("_product"))
        .where("_product IS NOT NULL")
        .groupBy("_cart")
        .agg(F.array_sort(F.collect_set("_product")).alias("product_ids"))
    )
    return reduce(DataFrame.unionByName, placed).join(products, "_cart", "left").select(
        "month", "place", F.coalesce("product_ids", F.array().cast("array<bigint>")).alias("product_ids"), "cart_value"
    )
