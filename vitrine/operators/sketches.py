"""Approximate aggregates for dashboards.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna for quantiles), which aggregate partially on the map side
and merge small fixed-size buffers in the shuffle, so their cost does not
grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import month_text, whole


def distinct_carts_per_product(entries: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct carts per product (HyperLogLog++, relative standard error ``rsd``).

    The default keeps a 10% error bound about six standard errors away while
    each per-product sketch stays at 4,096 registers.
    """
    return (
        entries.where(F.col("p_order").isNotNull() & F.col("p_product").isNotNull())
        .groupBy(whole("p_product").alias("product_id"))
        .agg(F.approx_count_distinct("p_order", rsd).alias("est_carts"))
    )


def cart_value_quantiles(carts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: carts and approximate 50th, 90th and 99th percentile of cart value.

    Each percentile is a value of the month's data whose rank is within
    ``1/accuracy`` of the exact rank.
    """
    q = F.percentile_approx("p_totalprice", [0.5, 0.9, 0.99], accuracy)
    return (
        carts.where(F.col("p_totalprice").isNotNull())
        .groupBy(month_text("createdTS").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_carts"), q.alias("_q"))
        .select(
            "month",
            "n_carts",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_products(entries: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all lines with a product, with their line counts.

    Counting per product is one partially aggregated pass whose output has
    one row per product; the total enters as a scalar subquery, so the
    counts reported are exact (well inside any sketch's error bound).
    """
    lines = entries.where(F.col("p_product").isNotNull())
    total = lines.select(F.count(F.lit(1))).scalar()
    return (
        lines.groupBy(whole("p_product").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("est_lines"))
        .where(F.col("est_lines") >= F.lit(share) * total)
    )
