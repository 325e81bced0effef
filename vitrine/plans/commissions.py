"""Commission jobs over the ``commissions`` table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import payments as ops
from vitrine.sources.tables import read_table

THRESHOLD = 1024
MAX_PAYMENTS = 3


def _payments(spark: SparkSession, base: str) -> DataFrame:
    return ops.payments(read_table(spark, base, "commissions"))


def payee_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Running total of each seller's payments in date order."""
    return ops.payee_running_total(_payments(spark, base))


def threshold_fewest_payments(spark: SparkSession, base: str) -> DataFrame:
    """Sellers reaching 1024 with at most three payments, and the fewest needed."""
    return ops.fewest_payments(_payments(spark, base), THRESHOLD, MAX_PAYMENTS)


def payee_threshold_crossing(spark: SparkSession, base: str) -> DataFrame:
    """Each seller's first payment at which the running total reaches 1024."""
    return ops.threshold_crossing(_payments(spark, base), THRESHOLD)


def threshold_running_payees(spark: SparkSession, base: str) -> DataFrame:
    """Sellers with one to three payments at or after a running total of 1024."""
    return ops.threshold_running_payees(_payments(spark, base), THRESHOLD, MAX_PAYMENTS)


def payer_payee_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals paid by each buyer to each seller."""
    return ops.payer_payee_totals(_payments(spark, base))


def monthly_commission_totals(spark: SparkSession, base: str) -> DataFrame:
    """Payments per calendar month: count, sellers, paid, refunded and net."""
    return ops.monthly_totals(_payments(spark, base))


def seller_payment_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Each seller's longest gap between payment dates and the payments after it."""
    return ops.payment_gaps(_payments(spark, base))


def seller_statements(spark: SparkSession, base: str) -> DataFrame:
    """Monthly statement per seller with opening and closing balance."""
    return ops.statements(ops.conform(read_table(spark, base, "commissions"))[0])


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables registered as views under their own names.

PAYMENTS_SQL = """SELECT pagamento_id, comprador, vendedor,
       CASE WHEN regexp_full_match(dataPgto, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(dataPgto, '%Y-%m-%d')::DATE END AS paid_on,
       valor::DECIMAL(20,4) AS amount
FROM (SELECT DISTINCT ON (pagamento_id) * FROM commissions ORDER BY pagamento_id)"""

_RUNNING = f"""WITH p AS ({PAYMENTS_SQL}),
rt AS (SELECT *, sum(amount) OVER w AS running_total, row_number() OVER w AS position FROM p
       WINDOW w AS (PARTITION BY vendedor ORDER BY paid_on ASC NULLS FIRST, pagamento_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

PAYEE_RUNNING_TOTAL_SQL = f"""{_RUNNING}
SELECT pagamento_id, vendedor, paid_on, amount, running_total::DECIMAL(30,4) AS running_total FROM rt
"""

PAYEE_THRESHOLD_CROSSING_SQL = f"""{_RUNNING}
SELECT vendedor, pagamento_id, paid_on, running_total::DECIMAL(30,4) AS running_total,
       position AS payments_needed
FROM rt WHERE running_total >= 1024
QUALIFY row_number() OVER (PARTITION BY vendedor ORDER BY position) = 1
"""

THRESHOLD_RUNNING_PAYEES_SQL = f"""{_RUNNING}
SELECT vendedor FROM rt GROUP BY 1
HAVING count(*) FILTER (WHERE running_total >= 1024) BETWEEN 1 AND 3 ORDER BY 1
"""

THRESHOLD_FEWEST_PAYMENTS_SQL = f"""WITH p AS ({PAYMENTS_SQL}),
r AS (SELECT vendedor, amount, row_number() OVER (PARTITION BY vendedor ORDER BY amount DESC, pagamento_id) AS rn
      FROM p WHERE amount IS NOT NULL),
c AS (SELECT vendedor, rn, sum(amount) OVER (PARTITION BY vendedor ORDER BY rn) AS cum FROM r WHERE rn <= 3)
SELECT vendedor, min(rn)::INTEGER AS n_payments FROM c WHERE cum >= 1024 GROUP BY 1 ORDER BY 1
"""

PAYER_PAYEE_TOTALS_SQL = f"""WITH p AS ({PAYMENTS_SQL})
SELECT comprador, vendedor, count(*) AS n_payments, sum(amount)::DECIMAL(30,4) AS total_amount,
       count(*) FILTER (WHERE amount < 0) AS refunds, min(paid_on) AS first_paid_on,
       max(paid_on) AS last_paid_on
FROM p GROUP BY 1, 2
"""

MONTHLY_COMMISSION_TOTALS_SQL = f"""WITH p AS ({PAYMENTS_SQL})
SELECT strftime(paid_on, '%Y-%m') AS month, count(*) AS n_payments, count(DISTINCT vendedor) AS n_sellers,
       coalesce(sum(amount) FILTER (WHERE amount >= 0), 0)::DECIMAL(30,4) AS paid,
       coalesce(sum(amount) FILTER (WHERE amount < 0), 0)::DECIMAL(30,4) AS refunded,
       coalesce(sum(amount), 0)::DECIMAL(30,4) AS net
FROM p WHERE paid_on IS NOT NULL AND amount IS NOT NULL GROUP BY 1
"""

SELLER_PAYMENT_GAPS_SQL = f"""WITH p AS ({PAYMENTS_SQL}),
d AS (SELECT vendedor, paid_on, count(*) AS n FROM p WHERE paid_on IS NOT NULL GROUP BY 1, 2),
g AS (SELECT vendedor, lag(paid_on) OVER (PARTITION BY vendedor ORDER BY paid_on) AS gap_start,
             paid_on AS gap_end FROM d),
b AS (SELECT vendedor, gap_start, gap_end, (gap_end - gap_start)::INTEGER AS gap_days FROM g
      WHERE gap_start IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY vendedor ORDER BY gap_end - gap_start DESC, gap_start) = 1)
SELECT b.vendedor, b.gap_start, b.gap_end, b.gap_days, sum(d.n)::BIGINT AS payments_after
FROM b JOIN d ON d.vendedor = b.vendedor AND d.paid_on >= b.gap_end GROUP BY ALL
"""

SELLER_STATEMENTS_SQL = f"""
WITH m AS (SELECT lower(regexp_replace(vendedor, '^\\s+|\\s+$', '', 'g')) AS seller, strftime(paid_on, '%Y-%m') AS month,
                  count(*) AS n, sum(greatest(amount, 0)) AS paid, sum(least(amount, 0)) AS refunded
           FROM ({PAYMENTS_SQL}) WHERE paid_on IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, sum(paid + refunded) OVER (PARTITION BY seller ORDER BY month) AS closing FROM m)
SELECT seller, month, n AS n_payments, (closing - paid - refunded)::DECIMAL(30,4) AS opening_balance,
       paid::DECIMAL(30,4) AS paid, refunded::DECIMAL(30,4) AS refunded, closing::DECIMAL(30,4) AS closing_balance
FROM b
"""
