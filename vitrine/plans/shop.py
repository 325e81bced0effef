"""Shop jobs: clean the raw exports and answer the abandoned-cart questions.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the raw
tables, reads only the tables it needs (Spark prunes their columns at the
scan), cleans them and runs one operator.  The ``*_SQL`` constants state
what each job returns as plain SQL over the raw tables; the test suite runs
them in DuckDB against the same files and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import baskets
from vitrine.operators import carts as ops
from vitrine.operators import export
from vitrine.operators.cleaning import clean_shop_table
from vitrine.session import checkpoint, job_dir
from vitrine.sources.catalog import write_text
from vitrine.sources.tables import read_raw, read_table


def cleaned(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Raw shop table ``name`` under ``base``, cleaned by its rule."""
    return clean_shop_table(read_raw(spark, base, name), name)


def _joined(spark: SparkSession, base: str) -> DataFrame:
    return ops.cart_entry_join(cleaned(spark, base, "carts"), cleaned(spark, base, "cart_entries"))


# ---------------------------------------------------------------- cleaning


def clean_carts(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned carts: complete rows, newest version of each key."""
    return cleaned(spark, base, "carts")


def clean_cart_entries(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned cart lines: complete rows, newest version of each key."""
    return cleaned(spark, base, "cart_entries")


def clean_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned addresses: complete rows, newest version of each key."""
    return cleaned(spark, base, "addresses")


def clean_shop_users(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned shop users: complete rows, newest version of each key."""
    return cleaned(spark, base, "shop_users")


def cart_entry_join(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned carts with their cleaned lines, clashing line columns prefixed."""
    return _joined(spark, base)


# ------------------------------------------------------- cart questions


def top_abandoned_products(spark: SparkSession, base: str) -> DataFrame:
    """Products ranked by the quantity on zero-value lines."""
    return ops.top_abandoned_products(cleaned(spark, base, "cart_entries"))


def abandonment_increase(spark: SparkSession, base: str) -> DataFrame:
    """Product-months whose line count rose over the previous month with lines."""
    return ops.abandonment_increase(_joined(spark, base), gaps="skip")


def abandonment_increase_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Product-months whose line count rose over the preceding calendar month."""
    return ops.abandonment_increase(_joined(spark, base), gaps="zero")


def product_launch_month(spark: SparkSession, base: str) -> DataFrame:
    """Each product's first month in carts and its lines and carts in that month."""
    return ops.product_launch_month(cleaned(spark, base, "cart_entries"))


def abandonment_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Carts per state of their delivery address."""
    return ops.abandonment_by_state(
        cleaned(spark, base, "carts"),
        cleaned(spark, base, "addresses"),
        cleaned(spark, base, "state_regions"),
    )


def abandonment_by_state_month(spark: SparkSession, base: str) -> DataFrame:
    """Carts and their value per delivery state and month."""
    return ops.abandonment_by_state_month(
        cleaned(spark, base, "carts"),
        cleaned(spark, base, "addresses"),
        cleaned(spark, base, "state_regions"),
    )


def monthly_product_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly report per product, the same month of different years merged."""
    return ops.monthly_report(_joined(spark, base), by_year=False)


def monthly_product_report_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Monthly report per product, each month of each year apart."""
    return ops.monthly_report(_joined(spark, base), by_year=True)


def daily_abandonment_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily report by cart creation date."""
    return ops.daily_report(_joined(spark, base))


def abandoned_value_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Carts, lines and unbilled value per shop site."""
    return ops.value_by_site(_joined(spark, base))


def installment_profile(spark: SparkSession, base: str) -> DataFrame:
    """Carts and their value by number of installments."""
    return ops.installment_profile(cleaned(spark, base, "carts"), cleaned(spark, base, "payment_infos"))


def payment_mode_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Carts and their value by payment mode."""
    return ops.payment_mode_breakdown(cleaned(spark, base, "carts"), cleaned(spark, base, "payment_modes"))


def user_abandonment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user: carts, first and last cart time and value."""
    return ops.user_abandonment_summary(cleaned(spark, base, "carts"))


def top_products_per_state(spark: SparkSession, base: str) -> DataFrame:
    """The five products in the most carts per delivery state."""
    return ops.top_products_per_state(
        cleaned(spark, base, "carts"),
        cleaned(spark, base, "cart_entries"),
        cleaned(spark, base, "addresses"),
        cleaned(spark, base, "state_regions"),
    )


def hourly_abandonment_profile(spark: SparkSession, base: str) -> DataFrame:
    """Carts by weekday and hour of creation."""
    return ops.hourly_profile(cleaned(spark, base, "carts"))


def basket_size_profile(spark: SparkSession, base: str) -> DataFrame:
    """Carts per month, site and number of distinct products."""
    return ops.basket_size_profile(cleaned(spark, base, "carts"), cleaned(spark, base, "cart_entries"))


# ------------------------------------------------ baskets and exports


def abandoned_product_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Carts holding each pair of distinct products."""
    return baskets.product_pairs(cleaned(spark, base, "cart_entries"))


def product_pair_lift(spark: SparkSession, base: str) -> DataFrame:
    """Support, confidence and lift of product pairs seen in at least two carts."""
    return baskets.pair_lift(cleaned(spark, base, "cart_entries"), min_carts=2)


def co_abandoned_top5(spark: SparkSession, base: str) -> DataFrame:
    """For each product, the five partners found in the most shared carts."""
    return baskets.co_abandoned_top(cleaned(spark, base, "cart_entries"), k=5)


def cart_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One row per cart with its line count, total quantity and lines."""
    return export.cart_rollup(cleaned(spark, base, "carts"), cleaned(spark, base, "cart_entries"))


def cart_export_text_order(spark: SparkSession, base: str) -> DataFrame:
    """The 50 export records with the largest line-detail text."""
    return export.cart_export(
        cleaned(spark, base, "carts"), cleaned(spark, base, "cart_entries"), n=50, order="text"
    )


def export_abandoned_carts(
    spark: SparkSession, base: str, path: str, n: int = 50, skip_nulls: bool = False
) -> DataFrame:
    """Write the text export of the ``n`` carts of highest total to ``path``.

    The file holds, per cart in rank order, its header line and one line per
    cart line; an earlier export at ``path`` is replaced.  With
    ``skip_nulls``, missing values leave no empty field.  Returns the records
    written.
    """
    chosen = export.cart_export(
        cleaned(spark, base, "carts"),
        read_raw(spark, base, "cart_entries"),
        n=n,
        order="total",
        clean_lines=lambda lines: clean_shop_table(lines, "cart_entries"),
        skip_nulls=skip_nulls,
    )
    records = checkpoint(chosen)
    write_text(export.export_text(records), path)
    return records


def abandoned_cart_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the 50 carts of highest total to the shared export folder."""
    return export_abandoned_carts(spark, base, job_dir(spark, "abandoned_cart_export", base) + "/carts.txt")


def cart_export_compact(spark: SparkSession, base: str) -> DataFrame:
    """Export the 50 carts of highest total without empty fields."""
    path = job_dir(spark, "cart_export_compact", base) + "/carts.txt"
    return export_abandoned_carts(spark, base, path, skip_nulls=True)


def cart_recovery_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per month, the share of users who came back within 7 days of leaving a cart."""
    return ops.recovery_rate(cleaned(spark, base, "carts"))


def enriched_top_entries(spark: SparkSession, base: str) -> DataFrame:
    """The 50 lines of highest value with user, payment, site and postal data."""
    return export.enriched_top_entries(
        cleaned(spark, base, "carts"),
        cleaned(spark, base, "cart_entries"),
        read_raw(spark, base, "shop_users"),
        read_raw(spark, base, "payment_modes"),
        read_raw(spark, base, "payment_infos"),
        read_raw(spark, base, "addresses"),
        read_raw(spark, base, "sites"),
        n=50,
        clean_lookup=clean_shop_table,
    )


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables registered as views under their own names.


def _latest(table: str, key: str = "PK", required: tuple[str, ...] = ("createdTS", "modifiedTS"),
            newest: str = "modifiedTS") -> str:
    # newest version first; among equal timestamps the later row of the export wins
    where = " AND ".join(f"{c} IS NOT NULL" for c in (key, *required))
    return (
        f"SELECT * EXCLUDE (_arrival) FROM (SELECT *, row_number() OVER () AS _arrival FROM {table}) "
        f"WHERE {where} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {newest} DESC NULLS LAST, _arrival DESC) = 1"
    )


CLEAN_CARTS_SQL = _latest("carts")
CLEAN_CART_ENTRIES_SQL = _latest("cart_entries")
CLEAN_ADDRESSES_SQL = _latest("addresses")
CLEAN_SHOP_USERS_SQL = _latest("shop_users")
CLEAN_PAYMENT_MODES_SQL = _latest("payment_modes")
CLEAN_STATE_REGIONS_SQL = _latest("state_regions")
CLEAN_PAYMENT_INFOS_SQL = _latest("payment_infos", required=(), newest="createdTS")
CLEAN_SITES_SQL = (
    "SELECT * FROM sites WHERE ITEMPK IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY ITEMPK ORDER BY LANGPK NULLS LAST, p_name NULLS LAST) = 1"
)

CART_ENTRY_JOIN_SQL = f"""
WITH c AS ({CLEAN_CARTS_SQL}), e AS ({CLEAN_CART_ENTRIES_SQL})
SELECT c.*, e.PK AS entries_PK, e.createdTS AS entries_createdTS,
       e.modifiedTS AS entries_modifiedTS, e.p_order, e.p_entrynumber, e.p_product,
       e.p_quantity, e.p_baseprice, e.p_totalprice AS entries_p_totalprice
FROM c JOIN e ON e.p_order = c.PK
"""

_JOINED = f"WITH j AS ({CART_ENTRY_JOIN_SQL})"

TOP_ABANDONED_PRODUCTS_SQL = f"""
WITH e AS ({CLEAN_CART_ENTRIES_SQL})
SELECT trunc(p_product)::BIGINT AS product_id, sum(trunc(p_quantity)::BIGINT)::BIGINT AS total_quantity
FROM e WHERE p_totalprice = 0 GROUP BY 1
ORDER BY total_quantity DESC NULLS LAST, product_id ASC NULLS LAST
"""

_MONTHLY_COUNTS = f"""{_JOINED},
n AS (SELECT trunc(p_product)::BIGINT AS product_id, strftime(createdTS, '%Y-%m') AS month,
             year(createdTS) * 12 + month(createdTS) - 1 AS month_no, count(*) AS n
      FROM j GROUP BY ALL)"""

ABANDONMENT_INCREASE_SQL = f"""{_MONTHLY_COUNTS}
SELECT product_id, month, increase FROM (
  SELECT product_id, month,
         n - coalesce(lag(n) OVER (PARTITION BY product_id ORDER BY month_no), 0) AS increase
  FROM n) WHERE increase > 0
ORDER BY product_id NULLS FIRST, month
"""

ABANDONMENT_INCREASE_CALENDAR_SQL = f"""{_MONTHLY_COUNTS}
SELECT a.product_id, a.month, (a.n - coalesce(b.n, 0))::BIGINT AS increase
FROM n a LEFT JOIN n b
  ON b.product_id IS NOT DISTINCT FROM a.product_id AND b.month_no = a.month_no - 1
WHERE a.n - coalesce(b.n, 0) > 0
ORDER BY a.product_id NULLS FIRST, a.month
"""

PRODUCT_LAUNCH_MONTH_SQL = f"""
WITH e AS ({CLEAN_CART_ENTRIES_SQL}),
f AS (SELECT p_product, min(createdTS) AS first_ts FROM e WHERE p_product IS NOT NULL GROUP BY 1)
SELECT trunc(e.p_product)::BIGINT AS product_id, strftime(f.first_ts, '%Y-%m') AS first_month,
       count(*) AS n_entries, count(DISTINCT e.p_order) AS n_carts
FROM e JOIN f ON e.p_product = f.p_product
WHERE strftime(e.createdTS, '%Y-%m') = strftime(f.first_ts, '%Y-%m')
GROUP BY 1, 2 ORDER BY n_entries DESC, product_id
"""

_STATE = f"""WITH c AS ({CLEAN_CARTS_SQL}), a AS ({CLEAN_ADDRESSES_SQL}), r AS ({CLEAN_STATE_REGIONS_SQL}),
cs AS (SELECT c.*, r.p_isocodeshort AS region_code FROM c
       JOIN a ON c.p_deliveryaddress = a.PK JOIN r ON a.p_region = r.PK)"""

ABANDONMENT_BY_STATE_SQL = f"""{_STATE}
SELECT region_code, count(*) AS n_carts FROM cs GROUP BY 1 ORDER BY n_carts DESC, region_code
"""

ABANDONMENT_BY_STATE_MONTH_SQL = f"""{_STATE}
SELECT region_code, strftime(createdTS, '%Y-%m') AS month, count(*) AS n_carts,
       sum(p_totalprice::DECIMAL(20,4))::DECIMAL(30,4) AS cart_value
FROM cs GROUP BY 1, 2
"""

_REPORT_MEASURES = """count(DISTINCT PK) AS abandoned_carts,
       sum(trunc(p_quantity)::BIGINT)::BIGINT AS items_abandoned,
       sum(entries_p_totalprice::DECIMAL(20,4)) AS s"""

MONTHLY_PRODUCT_REPORT_SQL = f"""{_JOINED},
g AS (SELECT month(createdTS)::INTEGER AS month, trunc(p_product)::BIGINT AS product_id, {_REPORT_MEASURES}
      FROM j GROUP BY 1, 2)
SELECT month, product_id, abandoned_carts, items_abandoned,
       format('{{:,.2f}}', round(s, 2)::DOUBLE) AS unbilled_value
FROM g WHERE product_id IS NOT NULL AND items_abandoned IS NOT NULL AND s IS NOT NULL
"""

MONTHLY_PRODUCT_REPORT_BY_YEAR_SQL = f"""{_JOINED},
g AS (SELECT strftime(createdTS, '%Y-%m') AS month, trunc(p_product)::BIGINT AS product_id, {_REPORT_MEASURES}
      FROM j GROUP BY 1, 2)
SELECT month, product_id, abandoned_carts, items_abandoned,
       format('{{:,.2f}}', round(s, 2)::DOUBLE) AS unbilled_value
FROM g WHERE product_id IS NOT NULL AND items_abandoned IS NOT NULL AND s IS NOT NULL
"""

DAILY_ABANDONMENT_REPORT_SQL = f"""{_JOINED},
g AS (SELECT createdTS::DATE AS date, {_REPORT_MEASURES} FROM j GROUP BY 1)
SELECT date, abandoned_carts, items_abandoned,
       CASE WHEN s IS NOT NULL THEN format('{{:,.2f}}', round_even(s, 2)::DOUBLE) END AS unbilled_value
FROM g
"""

ABANDONED_VALUE_BY_SITE_SQL = f"""{_JOINED}
SELECT p_site AS site_id, count(DISTINCT PK) AS n_carts, count(*) AS n_entries,
       sum(entries_p_totalprice::DECIMAL(20,4))::DECIMAL(30,4) AS unbilled_value
FROM j GROUP BY 1
"""

INSTALLMENT_PROFILE_SQL = f"""
WITH c AS ({CLEAN_CARTS_SQL}), p AS ({CLEAN_PAYMENT_INFOS_SQL})
SELECT p.p_installments AS installments, count(*) AS n_carts,
       sum(c.p_totalprice::DECIMAL(20,4))::DECIMAL(30,4) AS cart_value
FROM c LEFT JOIN p ON c.p_paymentinfo = p.PK GROUP BY 1
"""

PAYMENT_MODE_BREAKDOWN_SQL = f"""
WITH c AS ({CLEAN_CARTS_SQL}), m AS ({CLEAN_PAYMENT_MODES_SQL})
SELECT m.p_code AS payment_code, count(*) AS n_carts,
       sum(c.p_totalprice::DECIMAL(20,4))::DECIMAL(30,4) AS cart_value
FROM c LEFT JOIN m ON trunc(c.p_paymentmode)::BIGINT = m.PK GROUP BY 1
"""

USER_ABANDONMENT_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_CARTS_SQL})
SELECT p_user AS user_id, count(*) AS n_carts, min(createdTS) AS first_cart_at,
       max(createdTS) AS last_cart_at, sum(p_totalprice::DECIMAL(20,4))::DECIMAL(30,4) AS cart_value
FROM c WHERE p_user IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS_PER_STATE_SQL = f"""{_STATE}, e AS ({CLEAN_CART_ENTRIES_SQL}),
g AS (SELECT cs.region_code, trunc(e.p_product)::BIGINT AS product_id, count(DISTINCT cs.PK) AS n_carts
      FROM cs JOIN e ON e.p_order = cs.PK WHERE e.p_product IS NOT NULL GROUP BY 1, 2)
SELECT region_code, rank::INTEGER AS rank, product_id, n_carts FROM (
  SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY n_carts DESC, product_id) AS rank FROM g)
WHERE rank <= 5
"""

HOURLY_ABANDONMENT_PROFILE_SQL = f"""
WITH c AS ({CLEAN_CARTS_SQL})
SELECT isodow(createdTS)::INTEGER AS weekday, hour(createdTS)::INTEGER AS hour, count(*) AS n_carts,
       count(*) / sum(count(*)) OVER () AS share
FROM c GROUP BY 1, 2
"""

_BASKETS = f"""WITH e AS ({CLEAN_CART_ENTRIES_SQL}),
b AS (SELECT DISTINCT p_order AS cart, trunc(p_product)::BIGINT AS product FROM e
      WHERE p_order IS NOT NULL AND p_product IS NOT NULL),
p AS (SELECT x.product AS product1, y.product AS product2, count(*) AS n_carts
      FROM b x JOIN b y ON x.cart = y.cart AND x.product < y.product GROUP BY 1, 2)"""

ABANDONED_PRODUCT_PAIRS_SQL = f"""{_BASKETS}
SELECT product1, product2, n_carts FROM p ORDER BY n_carts DESC, product1, product2
"""

PRODUCT_PAIR_LIFT_SQL = f"""{_BASKETS},
s AS (SELECT product, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT count(DISTINCT cart) AS nb FROM b)
SELECT p.product1, p.product2, p.n_carts, p.n_carts / t.nb AS support,
       p.n_carts / s1.n AS confidence_12, p.n_carts / s2.n AS confidence_21,
       p.n_carts * t.nb / (s1.n * s2.n) AS lift
FROM p JOIN s s1 ON s1.product = p.product1 JOIN s s2 ON s2.product = p.product2, t
WHERE p.n_carts >= 2
"""

CO_ABANDONED_TOP5_SQL = f"""{_BASKETS},
both_ways AS (SELECT product1 AS product_id, product2 AS partner_id, n_carts FROM p
              UNION ALL SELECT product2, product1, n_carts FROM p)
SELECT product_id, rank::INTEGER AS rank, partner_id, n_carts FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n_carts DESC, partner_id) AS rank
  FROM both_ways) WHERE rank <= 5
"""

_LINES = f"""WITH c AS ({CLEAN_CARTS_SQL}), e AS ({CLEAN_CART_ENTRIES_SQL}),
l AS (SELECT p_order, sum(trunc(p_quantity)::BIGINT)::BIGINT AS total_quantity, count(*) AS count_entries,
             list({{'product_id': trunc(p_product)::BIGINT, 'quantity': trunc(p_quantity)::BIGINT,
                   'total': p_totalprice::DECIMAL(20,4)}} ORDER BY PK) AS entries,
             string_agg(concat_ws('|', coalesce(trunc(p_product)::BIGINT::VARCHAR, ''),
                                       coalesce(trunc(p_quantity)::BIGINT::VARCHAR, ''),
                                       coalesce(p_totalprice::DECIMAL(20,4)::VARCHAR, '')),
                        chr(10) ORDER BY PK) AS details
      FROM e WHERE p_order IS NOT NULL GROUP BY 1),
r AS (SELECT c.PK, c.p_totalprice,
             concat_ws('|', c.PK::VARCHAR, strftime(c.createdTS, '%Y-%m-%d %H:%M:%S'),
                       coalesce(c.p_totalprice::DECIMAL(20,4)::VARCHAR, ''), coalesce(c.p_guid, ''),
                       coalesce(trunc(c.p_paymentmode)::BIGINT::VARCHAR, ''), coalesce(c.p_statusinfo, ''),
                       coalesce(c.p_name, ''), coalesce(c.p_code, ''),
                       coalesce(l.total_quantity::VARCHAR, ''), coalesce(l.count_entries::VARCHAR, '')) AS line1,
             coalesce(l.details, '') AS products_details
      FROM c LEFT JOIN l ON l.p_order = c.PK)"""

CART_ROLLUP_SQL = f"""{_LINES}
SELECT c.PK AS cart_id, l.total_quantity, l.count_entries, l.entries FROM c LEFT JOIN l ON l.p_order = c.PK
"""

ABANDONED_CART_EXPORT_SQL = f"""{_LINES}
SELECT rank::INTEGER AS rank, line1, products_details FROM (
  SELECT *, row_number() OVER (ORDER BY p_totalprice DESC NULLS LAST, PK) AS rank FROM r)
WHERE rank <= 50
"""

CART_EXPORT_TEXT_ORDER_SQL = f"""{_LINES}
SELECT rank::INTEGER AS rank, line1, products_details FROM (
  SELECT *, row_number() OVER (ORDER BY products_details COLLATE "C" DESC, PK) AS rank FROM r)
WHERE rank <= 50
"""

ENRICHED_TOP_ENTRIES_SQL = f"""
WITH c AS ({CLEAN_CARTS_SQL}), e AS ({CLEAN_CART_ENTRIES_SQL}), u AS ({CLEAN_SHOP_USERS_SQL}),
m AS ({CLEAN_PAYMENT_MODES_SQL}), i AS ({CLEAN_PAYMENT_INFOS_SQL}), a AS ({CLEAN_ADDRESSES_SQL}),
s AS ({CLEAN_SITES_SQL}),
t AS (SELECT c.*, e.PK AS entry_id, e.p_totalprice AS line_value, e.p_quantity,
             row_number() OVER (ORDER BY e.p_totalprice DESC NULLS LAST, c.PK, e.PK NULLS FIRST) AS rank
      FROM c LEFT JOIN e ON e.p_order = c.PK QUALIFY rank <= 50)
SELECT t.rank::INTEGER AS rank, t.PK AS cart_id, t.createdTS AS created_ts, t.entry_id,
       t.line_value::DECIMAL(20,4) AS entry_total, u.p_uid AS user_uid, m.p_code AS payment_code,
       i.p_installments AS installments, s.p_name AS site_name, a.p_postalcode AS postal_code,
       trunc(t.p_quantity)::BIGINT AS quantity
FROM t LEFT JOIN u ON u.PK = t.p_user LEFT JOIN m ON m.PK = trunc(t.p_paymentmode)::BIGINT
LEFT JOIN i ON i.PK = t.p_paymentinfo LEFT JOIN a ON a.PK = t.p_deliveryaddress
LEFT JOIN s ON s.ITEMPK = t.p_site
"""

BASKET_SIZE_PROFILE_SQL = f"""
WITH c AS ({CLEAN_CARTS_SQL}), e AS ({CLEAN_CART_ENTRIES_SQL}),
l AS (SELECT p_order, count(DISTINCT trunc(p_product)::BIGINT) AS products, count(*) AS lines
      FROM e WHERE p_order IS NOT NULL GROUP BY 1)
SELECT strftime(c.createdTS, '%Y-%m') AS month, c.p_site AS site_id,
       coalesce(l.products, 0)::BIGINT AS basket_size, count(*) AS n_carts,
       avg(coalesce(l.lines, 0)) AS avg_lines
FROM c LEFT JOIN l ON l.p_order = c.PK GROUP BY 1, 2, 3
"""

CART_RECOVERY_RATE_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_CARTS_SQL}) WHERE p_user IS NOT NULL),
r AS (SELECT strftime(createdTS, '%Y-%m') AS month, p_user,
             EXISTS (SELECT 1 FROM c l WHERE l.p_user = c.p_user AND l.createdTS > c.createdTS
                     AND l.createdTS <= c.createdTS + INTERVAL 168 HOURS) AS back
      FROM c)
SELECT month, count(DISTINCT p_user) AS n_users, count(DISTINCT p_user) FILTER (back) AS recovered_users,
       count(DISTINCT p_user) FILTER (back) / count(DISTINCT p_user) AS recovery_rate
FROM r GROUP BY 1
"""
