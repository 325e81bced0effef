"""Visits to a cart, kept from a stream of its lines, to remind users once a cart has gone quiet.

A log keeps the visits of every cart.  A late line may start an earlier visit,
extend one or join two; the cart's visits are then reported again and replace
those reported before.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.streaming.jobs import run_stream
from vitrine.streaming.keyed_log import KeyedLog

VISITS = "firsts array<timestamp_ntz>, lasts array<timestamp_ntz>, lines array<array<bigint>>"


def merged_visits[T: (int, datetime)](spans: list[tuple[T, T, frozenset]], quiet: int | timedelta) -> list[tuple[T, T, frozenset]]:
    """Join spans ``(first, last, lines)`` that lie less than ``quiet`` apart, in order of time."""
    visits: list[tuple[T, T, frozenset]] = []
    for first, last, lines in sorted(spans, key=lambda span: span[:2]):
        if visits and first - visits[-1][1] < quiet:
            start, end, before = visits.pop()
            first, last, lines = start, max(end, last), before | lines
        visits.append((first, last, lines))
    return visits


def cart_visits_from_stream(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    checkpoint: str,
    quiet_hours: int = 24,
    continuous: bool = False,
    compact_every: int | None = 50,
) -> DataFrame:
    """Every visit to a cart: ``cart_id, started_at, last_activity_at, n_lines, remind_at``.

    Each line version is an activity of its cart at its ``modifiedTS``.  A
    visit is a run of activities less than ``quiet_hours`` apart, and
    ``remind_at`` is when the cart has been quiet that long.  Lines without a
    key, a cart or either timestamp are ignored.  Lines may arrive in any
    order, however late, and repeatedly.
    """
    quiet = timedelta(hours=quiet_hours)

    @F.udf(f"struct<{VISITS}>")
    def merge(firsts, lasts, lines, times, keys):
        known = list(zip(firsts or [], lasts or [], map(frozenset, lines or [])))
        fresh = [(at, at, frozenset([line])) for at, line in zip(times, keys)]
        visits = merged_visits(known + fresh, quiet)
        if visits != known:
            return [x[0] for x in visits], [x[1] for x in visits], [sorted(x[2]) for x in visits]
        return None

    merge = merge.asNondeterministic()  # or the test for changed visits would call it a second time

    log = KeyedLog(f"{store}/visits", spark.createDataFrame([], f"cart_id bigint, {VISITS}, counts array<int>").schema, "cart_id")

    def report(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.groupBy("cart_id").agg(F.collect_set(F.struct("at", "line")).alias("fresh"))
        visits = fresh.join(log.latest(spark, before_batch=batch_id), "cart_id", "left").select(
            "cart_id", merge("firsts", "lasts", "lines", "fresh.at", "fresh.line").alias("visits")
        ).where("visits IS NOT NULL")
        log.write(visits.select("cart_id", "visits.*", F.transform("visits.lines", F.size).alias("counts")), batch_id)
        log.maybe_compact(spark, batch_id, compact_every)

    activities = lines.where(
        "PK IS NOT NULL AND createdTS IS NOT NULL AND modifiedTS IS NOT NULL AND p_order IS NOT NULL"
    ).select(F.col("p_order").alias("cart_id"), F.col("PK").alias("line"), F.col("modifiedTS").alias("at"))
    run_stream(activities.writeStream.foreachBatch(report).option("checkpointLocation", checkpoint), continuous)
    return log.latest(spark).select("cart_id", F.inline(F.arrays_zip("firsts", "lasts", "counts"))).select(
        "cart_id",
        F.col("firsts").alias("started_at"),
        F.col("lasts").alias("last_activity_at"),
        F.col("counts").cast("bigint").alias("n_lines"),
        (F.col("lasts") + F.make_dt_interval(hours=F.lit(quiet_hours))).alias("remind_at"),
    )
