"""Approximate dashboard jobs over the raw shop tables under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import sketches as ops
from vitrine.plans.shop import cleaned


def approx_distinct_carts_per_product(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct carts per product."""
    return ops.distinct_carts_per_product(cleaned(spark, base, "cart_entries"))


def approx_cart_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cart value per month."""
    return ops.cart_value_quantiles(cleaned(spark, base, "carts"))


def approx_heavy_products(spark: SparkSession, base: str) -> DataFrame:
    """Products on at least one percent of all cleaned lines."""
    return ops.heavy_products(cleaned(spark, base, "cart_entries"))
