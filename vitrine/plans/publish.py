"""Publishing jobs: silver shop tables, gold reports, league and staff outputs.

These jobs write: managed tables into the ``silver`` / ``gold`` / ``trusted``
namespaces and datasets into folders.  Functions ending in ``_to`` take
their destinations as arguments; the ``(spark, base)`` versions put them in
a folder of the shared checkpoint area keyed by ``base``, so a rerun on the
same inputs replaces (or, for appends, extends) its own earlier outputs.
Results are returned as read back from what was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import baskets, carts, hierarchy, league, mart, payments, privacy, remarketing
from vitrine.operators.cleaning import SHOP_RULES, TIMESTAMPED, clean, clean_shop_table, stamp
from vitrine.operators.history import version_history
from vitrine.plans.commissions import MAX_PAYMENTS, THRESHOLD, THRESHOLD_RUNNING_PAYEES_SQL
from vitrine.plans.league import LEAGUE_STANDINGS_SQL
from vitrine.plans.quality import POSTAL_CODE_CHECK_SQL
from vitrine.plans.shop import (
    CLEAN_ADDRESSES_SQL,
    CLEAN_CART_ENTRIES_SQL,
    CLEAN_CARTS_SQL,
    CLEAN_PAYMENT_INFOS_SQL,
    CLEAN_PAYMENT_MODES_SQL,
    CLEAN_SHOP_USERS_SQL,
    CLEAN_SITES_SQL,
    CLEAN_STATE_REGIONS_SQL,
)
from vitrine.plans.staff import QUALIFYING_BOSS_SQL
from vitrine.session import job_dir
from vitrine.sources.catalog import (
    append_new_keys_at,
    ensure_namespace,
    recreate_table,
    register_table,
    save_table,
    write_path,
)
from vitrine.sources.tables import SCHEMAS, SHOP_TABLES, read_delimited, read_raw, read_table

# ------------------------------------------------------------------ shop


def run_concurrently(action, items) -> None:
    """Run ``action`` on every item from its own driver thread.

    Independent writes then run as concurrent Spark jobs and share the
    cluster, instead of queueing behind each other; the first failure is
    raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        for future in [pool.submit(action, item) for item in items]:
            future.result()


def load_shop_silver(
    spark: SparkSession,
    base: str,
    namespace: str = "silver",
    location: str | None = None,
    at: datetime | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Clean the eight raw shop tables and publish them as ``namespace.<table>``.

    Every table gets ``load_timestamp`` = ``at`` (one time for the whole
    run).  Returns one row per table: ``table_name, rows_read,
    rows_dropped_null, rows_dropped_duplicate, rows_written``.
    """
    at = at or datetime.now()
    ensure_namespace(spark, namespace, location)

    def publish_one(name: str) -> None:
        raw = read_raw(spark, base, name)
        save_table(stamp(clean(raw, SHOP_RULES[name]), at), f"{namespace}.{name}", True, format)

    run_concurrently(publish_one, SHOP_TABLES)
    stats = []
    for name in SHOP_TABLES:
        rule = SHOP_RULES[name]
        raw = read_table(spark, base, name)
        target = f"{namespace}.{name}"
        incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in (rule.key, *rule.required)])
        read = raw.agg(
            F.count(F.lit(1)).alias("rows_read"), F.count(F.when(incomplete, 1)).alias("rows_dropped_null")
        ).withColumn("table_name", F.lit(name))
        written = spark.table(target).agg(F.count(F.lit(1)).alias("rows_written")).withColumn(
            "table_name", F.lit(name)
        )
        stats.append(read.join(written, "table_name"))
    return reduce(DataFrame.unionByName, stats).select(
        "table_name",
        "rows_read",
        "rows_dropped_null",
        (F.col("rows_read") - F.col("rows_dropped_null") - F.col("rows_written")).alias(
            "rows_dropped_duplicate"
        ),
        "rows_written",
    )


def load_delimited_tables(
    spark: SparkSession,
    folder: str,
    names: tuple[str, ...],
    sep: str = "|",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
) -> DataFrame:
    """Read shop tables exported as delimited text (``<folder>/<name>``) and clean them.

    Each export has a header line and is typed with the table's declared
    schema.  Returns the same per-table counts as ``load_shop_silver``.
    """
    stats = []
    for name in names:
        rule = SHOP_RULES[name]
        raw = read_delimited(spark, f"{folder}/{name}", sep=sep, schema=SCHEMAS[name],
                             timestamp_format=timestamp_format)
        incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in (rule.key, *rule.required)])
        read = raw.agg(
            F.count(F.lit(1)).alias("rows_read"), F.count(F.when(incomplete, 1)).alias("rows_dropped_null")
        ).withColumn("table_name", F.lit(name))
        kept = clean(raw, rule).agg(F.count(F.lit(1)).alias("rows_written")).withColumn("table_name", F.lit(name))
        stats.append(read.join(kept, "table_name"))
    return reduce(DataFrame.unionByName, stats).select(
        "table_name",
        "rows_read",
        "rows_dropped_null",
        (F.col("rows_read") - F.col("rows_dropped_null") - F.col("rows_written")).alias(
            "rows_dropped_duplicate"
        ),
        "rows_written",
    )


def shop_silver_load(spark: SparkSession, base: str) -> DataFrame:
    """Publish the cleaned shop tables into the ``silver`` namespace."""
    return load_shop_silver(spark, base, location=job_dir(spark, "warehouse", base) + "/silver.db")


def _silver(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    return spark.table(f"{namespace}.{name}").drop("load_timestamp")


def publish_gold_reports(
    spark: SparkSession,
    silver: str = "silver",
    gold: str = "gold",
    location: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Answer the abandoned-cart questions from the silver tables and publish each as a gold table.

    Returns ``table_name, n_rows`` for the gold tables written.
    """
    c = _silver(spark, silver, "carts")
    e = _silver(spark, silver, "cart_entries")
    joined = carts.cart_entry_join(c, e)
    outputs = {
        "top_abandoned_products": carts.top_abandoned_products(e),
        "abandoned_product_pairs": baskets.product_pairs(e),
        "abandonment_increase": carts.abandonment_increase(joined),
        "product_launch_month": carts.product_launch_month(e),
        "abandonment_by_state": carts.abandonment_by_state(
            c, _silver(spark, silver, "addresses"), _silver(spark, silver, "state_regions")
        ),
        "monthly_product_report": carts.monthly_report(joined),
        "daily_abandonment_report": carts.daily_report(joined),
    }
    ensure_namespace(spark, gold, location)
    run_concurrently(lambda name: save_table(outputs[name], f"{gold}.{name}", True, format), list(outputs))
    sizes = []
    for name in outputs:
        sizes.append(
            spark.table(f"{gold}.{name}").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
                "table_name", F.lit(name)
            )
        )
    return reduce(DataFrame.unionByName, sizes).select("table_name", "n_rows")


def abandoned_cart_gold_reports(spark: SparkSession, base: str) -> DataFrame:
    """Load silver from the raw tables, then publish the gold cart reports."""
    root = job_dir(spark, "warehouse", base)
    load_shop_silver(spark, base, location=root + "/silver.db")
    return publish_gold_reports(spark, location=root + "/gold.db")


def publish_cart_history(
    spark: SparkSession, base: str, table: str = "silver.cart_history", location: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Replace ``table`` by every version of every cart and the period in which it was valid."""
    ensure_namespace(spark, table.rsplit(".", 1)[0], location)
    history = version_history(read_table(spark, base, "carts"), "PK", "modifiedTS", required=TIMESTAMPED)
    save_table(history, table, True, format)
    return spark.table(table)


def cart_history_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the history of all carts into the ``silver`` namespace."""
    return publish_cart_history(spark, base, location=job_dir(spark, "warehouse", base) + "/silver.db")


#: Dimension tables of the mart: the raw table, its key and the key's name in the mart.
MART_DIMENSIONS = {
    "users": ("shop_users", "PK", "user_id"),
    "addresses": ("addresses", "PK", "address_id"),
    "regions": ("state_regions", "PK", "region_id"),
    "payment_modes": ("payment_modes", "PK", "payment_mode_id"),
    "sites": ("sites", "ITEMPK", "site_id"),
}


def publish_cart_mart(
    spark: SparkSession, base: str, namespace: str = "mart", location: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Replace the reporting mart: five dimension tables and ``cart_lines``, the facts that point to them.

    The facts are resolved against the dimensions as they were written, so
    every key is found there.
    """
    ensure_namespace(spark, namespace, location)

    def cleaned(name: str) -> DataFrame:
        return clean_shop_table(read_raw(spark, base, name), name)

    def publish_one(name: str) -> None:
        source, key, member = MART_DIMENSIONS[name]
        save_table(mart.dimension(cleaned(source), key, member), f"{namespace}.{name}", True, format)

    run_concurrently(publish_one, MART_DIMENSIONS)
    dimensions = [spark.table(f"{namespace}.{name}") for name in MART_DIMENSIONS]
    facts = mart.cart_line_facts(cleaned("carts"), cleaned("cart_entries"), cleaned("payment_infos"), *dimensions)
    save_table(facts, f"{namespace}.cart_lines", True, format)
    return spark.table(f"{namespace}.cart_lines")


def cart_mart_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the mart of abandoned cart lines and return its facts."""
    return publish_cart_mart(spark, base, location=job_dir(spark, "warehouse", base) + "/mart.db")


def publish_remarketing_list(
    spark: SparkSession, base: str, table: str = "gold.remarketing_list", location: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Replace ``table`` by the contact list for cart recovery, one row per person."""
    ensure_namespace(spark, table.rsplit(".", 1)[0], location)
    contacts = remarketing.contact_list(
        *[clean_shop_table(read_raw(spark, base, name), name) for name in ("carts", "cart_entries", "shop_users")]
    )
    save_table(contacts, table, True, format)
    return spark.table(table)


def remarketing_list_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the contact list for cart recovery into the ``gold`` namespace."""
    return publish_remarketing_list(spark, base, location=job_dir(spark, "warehouse", base) + "/gold.db")


def publish_anonymous_carts(
    spark: SparkSession, base: str, table: str = "gold.anonymous_carts", location: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Replace ``table`` by the extract of carts for partners, without any cart, user or address id."""
    ensure_namespace(spark, table.rsplit(".", 1)[0], location)
    extract = privacy.anonymous_carts(
        *[clean_shop_table(read_raw(spark, base, name), name) for name in ("carts", "cart_entries", "addresses")]
    )
    save_table(extract, table, True, format)
    return spark.table(table)


def anonymous_carts_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the extract of carts for partners into the ``gold`` namespace."""
    return publish_anonymous_carts(spark, base, location=job_dir(spark, "warehouse", base) + "/gold.db")


# ---------------------------------------------------------------- league


def publish_league_to(spark: SparkSession, base: str, root: str, format: str = "parquet") -> DataFrame:
    """Publish teams and games, append new games only, and replace the gold standings.

    ``league.teams`` is replaced from the raw teams; the games folder under
    ``root`` is registered as ``league.games`` and extended with the games
    whose ``Jogo_id`` it does not hold yet; ``gold.league_standings`` is
    replaced by the standings computed from the stored tables.
    """
    ensure_namespace(spark, "league", f"{root}/league.db")
    ensure_namespace(spark, "gold", f"{root}/gold.db")
    save_table(read_table(spark, base, "teams"), "league.teams", replace=True, format=format)
    games_path = f"{root}/games"
    append_new_keys_at(spark, read_table(spark, base, "games"), games_path, "Jogo_id", format)
    spark.sql("DROP TABLE IF EXISTS league.games")
    register_table(spark, "league.games", games_path, format, SCHEMAS["games"])
    table = league.standings(spark.table("league.teams"), spark.table("league.games"))
    save_table(table, "gold.league_standings", replace=True, format=format)
    return spark.table("gold.league_standings").orderBy(F.col("points").desc(), "team_id")


def league_standings_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the league tables and standings under the shared job folder."""
    return publish_league_to(spark, base, job_dir(spark, "league", base))


def match_batch_append(spark: SparkSession, base: str) -> DataFrame:
    """Append the games batch to the stored games table, new ``Jogo_id`` values only."""
    path = job_dir(spark, "match_store", base) + "/games"
    return append_new_keys_at(spark, read_table(spark, base, "games"), path, "Jogo_id")


# ----------------------------------------------------- commissions, staff


def publish_commission_sellers_to(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Write the sellers reaching 1024 on one to three payment rows as Parquet at ``path``."""
    sellers = payments.threshold_running_payees(
        payments.payments(read_table(spark, base, "commissions")), THRESHOLD, MAX_PAYMENTS
    )
    write_path(sellers, path)
    return spark.read.parquet(path).orderBy("vendedor")


def commission_sellers_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the qualifying sellers to the gold folder of the shared job area."""
    return publish_commission_sellers_to(
        spark, base, job_dir(spark, "gold", base) + "/commission_sellers"
    )


def publish_indirect_boss_to(
    spark: SparkSession, base: str, path: str, table: str = "trusted.indirect_boss"
) -> DataFrame:
    """Write each employee's smallest-id qualifying boss to ``path`` and a managed table."""
    result = hierarchy.smallest_id_qualifying_boss(read_table(spark, base, "employees"))
    write_path(result, path)
    stored = spark.read.parquet(path)
    namespace = table.rsplit(".", 1)[0] if "." in table else None
    if namespace:
        ensure_namespace(spark, namespace, path.rsplit("/", 1)[0] + f"/{namespace}.db")
    recreate_table(spark, stored, table)
    return spark.table(table).orderBy("employee_id")


def indirect_boss_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the smallest-id qualifying boss per employee to the trusted area."""
    return publish_indirect_boss_to(spark, base, job_dir(spark, "trusted", base) + "/indirect_boss")


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables registered as views under their own names.

SHOP_CLEANING_SQL = {
    "carts": ("PK IS NULL OR createdTS IS NULL OR modifiedTS IS NULL", CLEAN_CARTS_SQL),
    "cart_entries": ("PK IS NULL OR createdTS IS NULL OR modifiedTS IS NULL", CLEAN_CART_ENTRIES_SQL),
    "addresses": ("PK IS NULL OR createdTS IS NULL OR modifiedTS IS NULL", CLEAN_ADDRESSES_SQL),
    "payment_infos": ("PK IS NULL", CLEAN_PAYMENT_INFOS_SQL),
    "shop_users": ("PK IS NULL OR createdTS IS NULL OR modifiedTS IS NULL", CLEAN_SHOP_USERS_SQL),
    "payment_modes": ("PK IS NULL OR createdTS IS NULL OR modifiedTS IS NULL", CLEAN_PAYMENT_MODES_SQL),
    "sites": ("ITEMPK IS NULL", CLEAN_SITES_SQL),
    "state_regions": ("PK IS NULL OR createdTS IS NULL OR modifiedTS IS NULL", CLEAN_STATE_REGIONS_SQL),
}

SHOP_SILVER_LOAD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, r.n AS rows_read, r.nulls AS rows_dropped_null,
       r.n - r.nulls - w.n AS rows_dropped_duplicate, w.n AS rows_written
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE {incomplete}) AS nulls FROM {name}) r,
     (SELECT count(*) AS n FROM ({cleaned})) w"""
    for name, (incomplete, cleaned) in SHOP_CLEANING_SQL.items()
)

LEAGUE_STANDINGS_PUBLISH_SQL = LEAGUE_STANDINGS_SQL

MATCH_BATCH_APPEND_SQL = """SELECT DISTINCT ON (Jogo_id) * FROM games WHERE Jogo_id IS NOT NULL ORDER BY Jogo_id"""

COMMISSION_SELLERS_PUBLISH_SQL = THRESHOLD_RUNNING_PAYEES_SQL

INDIRECT_BOSS_PUBLISH_SQL = QUALIFYING_BOSS_SQL

CART_HISTORY_LOAD_SQL = """
WITH h AS (SELECT DISTINCT * FROM carts WHERE PK IS NOT NULL AND createdTS IS NOT NULL AND modifiedTS IS NOT NULL),
m AS (SELECT PK, modifiedTS, row_number() OVER w AS version, lead(modifiedTS) OVER w AS valid_to
      FROM (SELECT DISTINCT PK, modifiedTS FROM h) WINDOW w AS (PARTITION BY PK ORDER BY modifiedTS))
SELECT h.*, m.version, m.valid_to FROM h JOIN m USING (PK, modifiedTS)
"""

CART_MART_PUBLISH_SQL = f"""
WITH c AS ({CLEAN_CARTS_SQL}), e AS ({CLEAN_CART_ENTRIES_SQL}), a AS ({CLEAN_ADDRESSES_SQL}),
u AS ({CLEAN_SHOP_USERS_SQL}), r AS ({CLEAN_STATE_REGIONS_SQL}), i AS ({CLEAN_PAYMENT_INFOS_SQL}),
p AS ({CLEAN_PAYMENT_MODES_SQL}), s AS ({CLEAN_SITES_SQL})
SELECT e.PK, c.PK, c.createdTS::DATE, trunc(e.p_product)::BIGINT, coalesce(u.PK, -1), coalesce(a.PK, -1), coalesce(r.PK, -1),
       coalesce(p.PK, -1), coalesce(s.ITEMPK, -1), i.p_installments, trunc(e.p_quantity)::BIGINT, e.p_totalprice::DECIMAL(20,4)
FROM e JOIN c ON e.p_order = c.PK
LEFT JOIN u ON c.p_user = u.PK LEFT JOIN a ON c.p_deliveryaddress = a.PK LEFT JOIN r ON a.p_region = r.PK
LEFT JOIN p ON c.p_paymentmode::BIGINT = p.PK LEFT JOIN s ON c.p_site = s.ITEMPK LEFT JOIN i ON c.p_paymentinfo = i.PK
"""

REMARKETING_LIST_PUBLISH_SQL = f"""
WITH c AS ({CLEAN_CARTS_SQL}), e AS ({CLEAN_CART_ENTRIES_SQL}), u AS ({CLEAN_SHOP_USERS_SQL}),
o AS (SELECT lower(trim(u.p_uid)) AS login, c.* FROM c JOIN u ON c.p_user = u.PK WHERE trim(u.p_uid) <> ''),
b AS (SELECT p_order, list_sort(list(DISTINCT trunc(p_product)::BIGINT)) AS product_ids
      FROM e WHERE p_order IS NOT NULL AND p_product IS NOT NULL GROUP BY p_order),
n AS (SELECT login, count(*) AS n_carts FROM o GROUP BY login)
SELECT login, o.PK AS cart_id, o.p_user AS user_id, o.createdTS AS created_ts, o.p_totalprice::DECIMAL(20,4) AS cart_value,
       product_ids, n_carts
FROM o JOIN b ON o.PK = b.p_order JOIN n USING (login)
QUALIFY row_number() OVER (PARTITION BY login ORDER BY o.createdTS DESC, o.PK DESC) = 1
"""

# one round for each number of digits: the groups that are large enough, and the carts left for the next round
_PLACE_ROUNDS = ",\n".join(
    f"""s{n} AS (SELECT *, CASE WHEN {n} = 0 THEN '' ELSE left(code, {n}) END AS start FROM o{n}),
g{n} AS (SELECT month, start AS place FROM s{n} WHERE start IS NOT NULL GROUP BY ALL HAVING count(DISTINCT p_user) >= 5),
p{n} AS MATERIALIZED (SELECT s.* EXCLUDE (start), g.place FROM s{n} s LEFT JOIN g{n} g ON s.month = g.month AND s.start = g.place),
o{n - 1 if n else "_withheld"} AS (SELECT * EXCLUDE (place) FROM p{n} WHERE place IS NULL)"""
    for n in range(5, -1, -1)
)

ANONYMOUS_CARTS_PUBLISH_SQL = f"""
WITH c AS ({CLEAN_CARTS_SQL}), e AS ({CLEAN_CART_ENTRIES_SQL}), a AS ({POSTAL_CODE_CHECK_SQL}),
b AS (SELECT p_order, list_sort(list(DISTINCT trunc(p_product)::BIGINT)) AS product_ids FROM e WHERE p_product IS NOT NULL GROUP BY p_order),
o5 AS (SELECT c.PK, p_user, strftime(createdTS, '%Y-%m') AS month, postal_code AS code, p_totalprice::DECIMAL(20,4) AS cart_value
       FROM c LEFT JOIN a ON c.p_deliveryaddress = a.address_id WHERE p_user IS NOT NULL),
{_PLACE_ROUNDS}
SELECT month, place, coalesce(product_ids, []) AS product_ids, cart_value
FROM ({" UNION ALL ".join(f"SELECT * FROM p{n} WHERE place IS NOT NULL" for n in range(6))}) p LEFT JOIN b ON p.PK = b.p_order
"""
