"""Whom to write to about a cart they left: price drops, the contact list and the chance that they return anyway."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import money, whole
from vitrine.operators.integrity import normalised_login
from vitrine.session import materialize


def price_drops(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Products that a user left in a cart at a higher price than they have now.

    A price is the unit price on the latest line (by creation, then key): of
    the user's carts for ``cart_price``, of all lines for ``current_price``.
    The latest line of a product is the latest of its users' latest lines, so
    both come from one aggregation that starts before the shuffle, and no
    task needs all lines of a product.
    """
    lines = entries.select(
        F.col("createdTS").alias("created"),
        F.col("PK").alias("line"),
        money("p_baseprice").alias("price"),
        whole("p_product").alias("product_id"),
        "p_order",
    ).where("price IS NOT NULL AND product_id IS NOT NULL")
    owners = carts.where("p_user IS NOT NULL").select(F.col("PK").alias("cart_id"), F.col("p_user").alias("user_id"))
    latest = (
        lines.join(owners, F.col("p_order") == F.col("cart_id"), "left")
        .groupBy("product_id", "user_id")
        .agg(F.max(F.struct("created", "line", "price", "cart_id")).alias("left"))
    )
    current = latest.groupBy("product_id").agg(F.max("left").alias("now"))
    return (
        latest.where("user_id IS NOT NULL")
        .join(current, "product_id")
        .where("now.price < left.price")
        .select(
            "user_id",
            "product_id",
            "left.cart_id",
            F.col("left.price").alias("cart_price"),
            F.col("now.price").alias("current_price"),
            F.col("now.created").alias("priced_at"),
        )
    )


def contact_list(carts: DataFrame, entries: DataFrame, users: DataFrame) -> DataFrame:
    """Each person once, with the latest cart they left, its products and how many carts they left.

    A person is a login, compared without case and outer white space; it may
    stand behind several user keys.  Only carts with a product are offered,
    the latest by creation, then by key; ``n_carts`` counts all carts.
    People without a login or without such a cart are left out.
    """
    people = users.select(F.col("PK").alias("_user"), normalised_login().alias("login")).where("login <> ''")
    products = (
        entries.select("p_order", whole("p_product").alias("product_id"))
        .where("p_order IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("p_order")
        .agg(F.array_sort(F.collect_set("product_id")).alias("product_ids"))
    )
    cart = F.struct(
        F.col("createdTS").alias("created_ts"),
        F.col("PK").alias("cart_id"),
        F.col("p_user").alias("user_id"),
        money("p_totalprice").alias("cart_value"),
        "product_ids",
    )
    return (
        carts.join(people, F.col("p_user") == F.col("_user"))
        .join(products, F.col("PK") == F.col("p_order"), "left")
        .groupBy("login")
        .agg(F.max(F.when(F.col("product_ids").isNotNull(), cart)).alias("cart"), F.count(F.lit(1)).alias("n_carts"))
        .where("cart IS NOT NULL")
        .select("login", "cart.cart_id", "cart.user_id", "cart.created_ts", "cart.cart_value", "cart.product_ids", "n_carts")
    )


# ------------------------------------------------------- chance of returning

SIGNALS = ("carts", "carts_90d", "carts_30d", "days_since_last", "days_known")


def _over_user(aggregate: str, frame: str) -> Column:
    return F.expr(f"{aggregate} OVER (PARTITION BY p_user ORDER BY createdTS RANGE BETWEEN {frame})")


def return_signals(carts: DataFrame, hours: int = 168) -> DataFrame:
    """What was known of the user when each cart was created, and ``returned``: whether another cart followed in time.

    The signals count carts created up to the cart's own time, so later carts
    never change them.  They are on a logarithmic scale in half steps, which
    leaves few distinct combinations however many carts there are.
    """
    moment = "INTERVAL '0.000001' SECOND"
    following = _over_user("min(createdTS)", f"{moment} FOLLOWING AND UNBOUNDED FOLLOWING")
    days = lambda since: F.date_diff("createdTS", since)
    step = lambda x: F.floor(2 * F.log2(1 + x)) / 2
    known = carts.where("p_user IS NOT NULL").select(
        F.col("PK").alias("cart_id"),
        F.col("p_user").alias("user_id"),
        "createdTS",
        F.coalesce(following <= F.col("createdTS") + F.expr(f"INTERVAL {hours} HOURS"), F.lit(False)).alias("returned"),
        _over_user("count(*)", "UNBOUNDED PRECEDING AND CURRENT ROW").alias("carts"),
        _over_user("count(*)", "INTERVAL 90 DAYS PRECEDING AND CURRENT ROW").alias("carts_90d"),
        _over_user("count(*)", "INTERVAL 30 DAYS PRECEDING AND CURRENT ROW").alias("carts_30d"),
        _over_user("max(createdTS)", f"UNBOUNDED PRECEDING AND {moment} PRECEDING").alias("_last"),
        _over_user("min(createdTS)", "UNBOUNDED PRECEDING AND CURRENT ROW").alias("_first"),
    )
    return known.withColumns(
        {"days_since_last": F.coalesce(days("_last"), F.lit(1000)), "days_known": days("_first")}
    ).select("cart_id", "user_id", "createdTS", "returned", *[step(F.col(c)).alias(c) for c in SIGNALS])


def return_propensity(carts: DataFrame, hours: int = 168, scored_days: int = 90) -> DataFrame:
    """The chance that a user comes back within ``hours`` of each cart of the last ``scored_days``.

    Carts whose outcome is still open are left out.  A logistic regression
    learns from the carts whose outcome was known when the scored period
    began.  It reads their counts by combination of signals, so fitting takes
    the same time however many carts there are.  Without earlier carts every
    chance is one half.
    """
    signals, found = materialize(return_signals(carts, hours), F.max("createdTS").alias("end"))
    end = F.lit(found["end"]).cast("timestamp_ntz")
    outcome, period = F.expr(f"INTERVAL {hours} HOURS"), F.expr(f"INTERVAL {scored_days} DAYS")
    past = (
        signals.where(F.col("createdTS") <= end - period - outcome)
        .groupBy("returned", *SIGNALS)
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    # one made-up cart of each outcome keeps the fit defined when the past has only one, or none
    one = [F.lit(0.0).alias(c) for c in SIGNALS]
    either = carts.sparkSession.range(2).select((F.col("id") == 1).alias("returned"), *one, F.lit(0.5).alias("weight"))
    rows = past.unionByName(either).withColumn("label", F.col("returned").cast("double"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(
        VectorAssembler(inputCols=list(SIGNALS), outputCol="features").transform(rows.coalesce(1))
    )
    score = F.lit(float(model.intercept))
    for name, factor in zip(SIGNALS, model.coefficients):
        score = score + F.lit(float(factor)) * F.col(name)
    return signals.where((F.col("createdTS") > end - period) & (F.col("createdTS") <= end - outcome)).select(
        "cart_id", "user_id", "returned", (1 / (1 + F.exp(-score))).alias("probability")
    )
