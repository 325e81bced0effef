"""Streaming jobs over the raw tables under a base folder.

The folder is read as a stream of arriving files of one table.  Outputs and
checkpoints live in a folder of the application's checkpoint area keyed by
the base folder, so running a job again in the same application resumes from
its checkpoint: files already processed are skipped and the final result
stays the same.  For recovery across application restarts, call the
functions in ``vitrine.streaming.jobs`` with fixed store and checkpoint
folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans.commissions import PAYEE_THRESHOLD_CROSSING_SQL, THRESHOLD
from vitrine.plans.league import LEAGUE_STANDINGS_SQL
from vitrine.plans.shop import CLEAN_CART_ENTRIES_SQL, DAILY_ABANDONMENT_REPORT_SQL, cleaned
from vitrine.session import job_dir
from vitrine.sources.tables import read_table
from vitrine.streaming import jobs
from vitrine.streaming.visits import cart_visits_from_stream


def _dirs(spark: SparkSession, job: str, base: str) -> tuple[str, str]:
    root = job_dir(spark, job, base)
    return root + "/store", root + "/checkpoint"


def cart_entries_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned cart-line table kept from a stream of raw cart lines."""
    store, checkpoint = _dirs(spark, "entries_incremental", base)
    lines = jobs.table_stream(spark, base, "cart_entries")
    return jobs.load_entries_incrementally(spark, lines, store, checkpoint)


def daily_report_stream(spark: SparkSession, base: str) -> DataFrame:
    """Daily abandonment report kept current from a stream of cart lines."""
    store, checkpoint = _dirs(spark, "daily_report_stream", base)
    lines = jobs.table_stream(spark, base, "cart_entries")
    return jobs.daily_report_from_stream(spark, lines, cleaned(spark, base, "carts"), store, checkpoint)


def games_stream_standings(spark: SparkSession, base: str) -> DataFrame:
    """League standings kept current from a stream of match rows."""
    store, checkpoint = _dirs(spark, "games_stream", base)
    games = jobs.table_stream(spark, base, "games")
    return jobs.standings_from_stream(spark, games, read_table(spark, base, "teams"), store, checkpoint)


def commission_crossings_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each seller's first payment reaching 1024, kept current from a payment stream."""
    store, checkpoint = _dirs(spark, "crossings_stream", base)
    pays = jobs.table_stream(spark, base, "commissions")
    return jobs.crossings_from_stream(spark, pays, store, checkpoint, THRESHOLD)


def cart_reminders_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every visit to a cart and when to remind its user, kept from a stream of cart lines."""
    store, checkpoint = _dirs(spark, "cart_reminders", base)
    lines = jobs.table_stream(spark, base, "cart_entries")
    return cart_visits_from_stream(spark, lines, store, checkpoint)


# ------------------------------------------------------------ reference SQL
# A stream's final result equals its batch counterpart on the whole table.

CART_ENTRIES_INCREMENTAL_LOAD_SQL = CLEAN_CART_ENTRIES_SQL
DAILY_REPORT_STREAM_SQL = DAILY_ABANDONMENT_REPORT_SQL
GAMES_STREAM_STANDINGS_SQL = LEAGUE_STANDINGS_SQL
COMMISSION_CROSSINGS_STREAM_SQL = PAYEE_THRESHOLD_CROSSING_SQL

CART_REMINDERS_STREAM_SQL = """
WITH a AS (SELECT p_order, PK, modifiedTS, modifiedTS - lag(modifiedTS) OVER (PARTITION BY p_order ORDER BY modifiedTS) AS gap
           FROM cart_entries WHERE PK IS NOT NULL AND createdTS IS NOT NULL AND modifiedTS IS NOT NULL AND p_order IS NOT NULL),
v AS (SELECT *, count(*) FILTER (WHERE gap >= INTERVAL 24 HOURS)
                OVER (PARTITION BY p_order ORDER BY modifiedTS RANGE UNBOUNDED PRECEDING) AS visit FROM a)
SELECT p_order AS cart_id, min(modifiedTS) AS started_at, max(modifiedTS) AS last_activity_at, count(DISTINCT PK) AS n_lines,
       max(modifiedTS) + INTERVAL 24 HOURS AS remind_at
FROM v GROUP BY p_order, visit
"""
