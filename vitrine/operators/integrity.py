"""Data-quality checks on the shop tables.

Each check returns the offending rows (or a small profile), ready to be
published for repair.  Reference checks stack every (cart, reference kind,
id) into one frame and anti-join it once against the stacked keys of all
target tables: one shuffle instead of one per reference.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import MONEY, money, normalised_text, whole


def orphan_entries(entries: DataFrame, carts: DataFrame) -> DataFrame:
    """Lines without a cart key, or whose cart is not among ``carts``."""
    known = carts.select(F.col("PK").alias("_cart"))
    unmatched = entries.join(known, F.col("p_order") == F.col("_cart"), "left_anti")
    return unmatched.select(
        F.col("PK").alias("entry_id"),
        F.col("p_order").alias("cart_id"),
        F.when(F.col("p_order").isNull(), "no cart key").otherwise("cart not found").alias("reason"),
    )


def dangling_references(carts: DataFrame, targets: Mapping[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Cart references that point to no row of their target table.

    ``targets`` maps a reference kind to ``(cart column, target frame,
    target key)``; a cart column holding a double id is compared as bigint.
    """
    refs = None
    keys = None
    for kind, (column, frame, key) in targets.items():
        r = carts.select(
            F.col("PK").alias("cart_id"), F.lit(kind).alias("reference"), whole(column).alias("missing_id")
        ).where(F.col("missing_id").isNotNull())
        k = frame.select(F.lit(kind).alias("_kind"), F.col(key).alias("_key")).where("_key IS NOT NULL")
        refs = r if refs is None else refs.unionByName(r)
        keys = k if keys is None else keys.unionByName(k)
    return refs.join(
        keys.distinct(),
        (F.col("reference") == F.col("_kind")) & (F.col("missing_id") == F.col("_key")),
        "left_anti",
    )


def total_mismatch(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Carts whose stored total differs from the exact sum of their line totals."""
    sums = (
        entries.where(F.col("p_totalprice").isNotNull() & F.col("p_order").isNotNull())
        .groupBy(F.col("p_order").alias("cart_id"))
        .agg(F.sum(money("p_totalprice")).alias("_sum"))
    )
    return (
        carts.where(F.col("p_totalprice").isNotNull())
        .select(F.col("PK").alias("cart_id"), money("p_totalprice").alias("cart_total"))
        .join(sums, "cart_id")
        .where(F.col("cart_total") != F.col("_sum"))
        .select(
            "cart_id",
            "cart_total",
            F.col("_sum").cast(MONEY).alias("entries_total"),
            (F.col("cart_total") - F.col("_sum")).cast("decimal(21,4)").alias("difference"),
        )
    )


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per raw table, keys held by two or more rows and their number of distinct versions.

    A version is told by a 128-bit digest of all columns (NULL equals NULL),
    so only keys and digests are shuffled, not whole rows.
    """
    out = None
    for name, (df, key) in tables.items():
        values = [F.col(c) for c in df.columns]
        gaps = F.concat(*[c.isNull().cast("int").cast("string") for c in values])  # a hash skips NULLs
        versions = (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"), F.xxhash64(gaps, *values).alias("_one"), F.xxhash64(*reversed(values), gaps).alias("_two"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        keys = (
            versions.groupBy("key_value")
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(name).alias("table_name"), "key_value", "n_rows", "n_versions")
        )
        out = keys if out is None else out.unionByName(keys)
    return out


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, distinct values and rows with the most common value.

    All columns of all tables are counted by value in one aggregation, which
    starts before the shuffle.  0.0 and -0.0 are one value, and so are all
    NaN; NULL is none.  Tables without rows have zeros.
    """
    counted = None
    for name, df in tables.items():
        text = lambda c, kind: (F.col(c) + F.lit(0.0) if kind in ("double", "float") else F.col(c)).cast("string")
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), text(c, kind).alias("value")) for c, kind in df.dtypes])
        rows = df.select(F.lit(name).alias("table_name"), F.inline(cells))
        counted = rows if counted is None else counted.unionByName(rows)
    by_value = counted.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    found = by_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(~known, F.col("n"))).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.max(F.when(known, F.col("n"))).alias("n_most_common"),
    )
    columns = [(name, c) for name, df in tables.items() for c in df.columns]
    every = df.sparkSession.createDataFrame(columns, "table_name string, column_name string")
    return every.join(found, ["table_name", "column_name"], "left").na.fill(0)


LATENESS_BUCKETS = ("before cart", "under 1 hour", "1 hour to 1 day", "1 to 7 days", "over 7 days")


def late_entry_profile(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """How long after their cart lines are created, in five buckets.

    The share divides by a total over the five bucket rows only.
    """
    c = carts.select(F.col("PK").alias("_cart"), F.col("createdTS").alias("_cart_ts"))
    micros = F.timestamp_diff("MICROSECOND", F.col("_cart_ts"), F.col("createdTS"))
    hour = 3_600_000_000
    bucket = (
        F.when(F.col("_lag") < 0, LATENESS_BUCKETS[0])
        .when(F.col("_lag") < hour, LATENESS_BUCKETS[1])
        .when(F.col("_lag") < 24 * hour, LATENESS_BUCKETS[2])
        .when(F.col("_lag") < 7 * 24 * hour, LATENESS_BUCKETS[3])
        .otherwise(LATENESS_BUCKETS[4])
    )
    counts = (
        entries.join(c, F.col("p_order") == F.col("_cart"))
        .withColumn("_lag", micros)
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_entries"), F.max("_lag").alias("_max"))
    )
    return counts.select(
        "bucket",
        "n_entries",
        (F.col("n_entries") / F.sum("n_entries").over(Window.partitionBy())).alias("share"),
        # the cast to bigint truncates toward zero
        (F.col("_max") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


def normalised_login(col: str = "p_uid") -> F.Column:
    """A login compared without case or surrounding white space."""
    return normalised_text(col)


def duplicate_logins(users: DataFrame) -> DataFrame:
    """Logins held by two or more user keys once case and outer spaces are ignored."""
    return (
        users.where(F.col("p_uid").isNotNull())
        .select(normalised_login().alias("login"), "PK")
        .groupBy("login")
        .agg(F.countDistinct("PK").alias("n_users"), F.array_sort(F.collect_set("PK")).alias("user_ids"))
        .where(F.col("n_users") >= 2)
    )


def postal_codes(addresses: DataFrame) -> DataFrame:
    """Postal codes as eight digits, with ``ok``, ``missing`` or ``invalid`` status."""
    raw = F.col("p_postalcode")
    no_spaces = F.regexp_replace(raw, " ", "")
    one_hyphen_less = F.regexp_replace(no_spaces, "^([^-]*)-", "$1")
    readable = one_hyphen_less.rlike(r"^[0-9]{8}\z")
    missing = raw.isNull() | (F.trim(raw) == "")
    return addresses.select(
        F.col("PK").alias("address_id"),
        raw.alias("raw"),
        F.when(~missing & readable, one_hyphen_less).alias("postal_code"),
        F.when(missing, "missing").when(readable, "ok").otherwise("invalid").alias("status"),
    )


def line_value_mismatch(entries: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Lines whose value is neither zero nor unit price times quantity (within ``tolerance``)."""
    expected = money(F.col("p_baseprice") * F.col("p_quantity"))
    total = money("p_totalprice")
    return (
        entries.where(
            F.col("p_totalprice").isNotNull()
            & F.col("p_quantity").isNotNull()
            & F.col("p_baseprice").isNotNull()
        )
        .select(
            F.col("PK").alias("entry_id"),
            F.col("p_order").alias("cart_id"),
            total.alias("total"),
            expected.alias("expected"),
        )
        .where((F.col("total") != 0) & (F.abs(F.col("total") - F.col("expected")) > F.lit(tolerance)))
        .withColumn("difference", (F.col("total") - F.col("expected")).cast("decimal(21,4)"))
    )
