"""Streaming jobs: incremental silver load, live standings, live reports.

Every job reads a folder of arriving Parquet files as a stream, keeps its
progress in a checkpoint folder (restart = same final result, no row lost
or doubled) and runs with ``trigger(availableNow=True)``: it processes
whatever has arrived and stops, which suits scheduled incremental runs.
Pass ``continuous=True`` to keep a query running instead.

Late data is accepted without any cut-off.  Jobs that must revise earlier
results (a newer version of a cart line, a payment dated before ones
already seen) keep a replay-safe log of their input (``KeyedLog``) and
recompute only the keys a micro-batch touched: the report dates of the
carts it changed, the sellers it paid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vitrine.functions import month_text
from vitrine.operators import carts as cart_ops
from vitrine.operators import league, payments
from vitrine.operators.cleaning import SHOP_RULES, clean, latest_per_key
from vitrine.operators.export import lines_of
from vitrine.sources.catalog import ATOMIC_COMMIT, read_if_present
from vitrine.sources.tables import SCHEMAS, with_arrival
from vitrine.streaming.keyed_log import KeyedLog

ENTRY_RULE = SHOP_RULES["cart_entries"]


def table_stream(
    spark: SparkSession, folder: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the raw table ``table`` from ``folder``: files ``<table>*.parquet``, or folders of part files.

    With ``max_files`` each micro-batch takes at most that many new files, in
    arrival order.  Rows carry their arrival position (file and row index),
    so versions with equal timestamps inside a micro-batch are decided as in
    the batch jobs; across micro-batches the later batch wins.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return with_arrival(reader.parquet(f"{folder}/{table}*.parque[t]"))


def run_stream(writer, continuous: bool) -> StreamingQuery:
    query = (writer if continuous else writer.trigger(availableNow=True)).start()
    if not continuous:
        query.awaitTermination()
    return query


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


# ------------------------------------------------------------ cart lines


def entries_log(spark: SparkSession, store: str) -> KeyedLog:
    return KeyedLog(f"{store}/entries", _schema(spark, SCHEMAS["cart_entries"]), "PK", ENTRY_RULE.newest_first)


def load_entries_incrementally(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    checkpoint: str,
    continuous: bool = False,
    compact_every: int | None = 50,
) -> DataFrame:
    """Keep the cleaned cart-line table under ``store`` up to date from a stream of raw lines.

    Each micro-batch drops incomplete rows and keeps the newest version of
    each key within the batch; the table is the newest version per key
    across all batches, so an older version arriving late never wins.
    Returns the table as it stands after the run.
    """
    log = entries_log(spark, store)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(clean(batch, ENTRY_RULE), batch_id)
        log.maybe_compact(spark, batch_id, compact_every)

    writer = lines.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    run_stream(writer, continuous)
    return log.latest(spark)


REPORT_DDL = (
    "date date, abandoned_carts bigint, items_abandoned bigint, unbilled_value string, month string"
)


def daily_report_from_stream(
    spark: SparkSession,
    lines: DataFrame,
    carts: DataFrame,
    store: str,
    checkpoint: str,
    continuous: bool = False,
    compact_every: int | None = 50,
) -> DataFrame:
    """The daily report over a stream of cart lines and the cleaned ``carts``.

    Per micro-batch: store the lines, find the months of every cart the
    batch touches (through the new lines and the versions they replace),
    recompute the report days of exactly those months and overwrite those
    month partitions of the report.  Only line keys that touch those months
    are folded to their newest version; the rest of the log is only scanned
    by the key filters.  A month left without lines keeps an empty marker
    row, hidden on read.
    """
    log = entries_log(spark, store)
    report_path = f"{store}/daily_report"
    cart_months = carts.select(F.col("PK").alias("_cart"), month_text("createdTS").alias("_month"))

    def fold(versions: DataFrame) -> DataFrame:
        order = [F.col("modifiedTS").desc_nulls_last(), F.col("batch_id").desc()]
        return latest_per_key(versions, "PK", prefer=order).drop("batch_id")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        log.write(clean(batch, ENTRY_RULE), batch_id)
        fresh = log.batch(spark, batch_id)
        earlier = log.read(spark, before_batch=batch_id)
        replaced = fold(earlier.join(fresh.select("PK"), "PK", "left_semi"))
        touched = fresh.select("p_order").unionByName(replaced.select("p_order"))
        months = (
            cart_months.join(touched, F.col("_cart") == F.col("p_order"), "left_semi")
            .select(F.col("_month").alias("month"))
            .distinct()
        )
        in_months = carts.join(
            cart_months.join(months, F.col("_month") == F.col("month"), "left_semi").select("_cart"),
            F.col("PK") == F.col("_cart"),
            "left_semi",
        )
        current = lines_of(log.read(spark), in_months, fold)
        rows = cart_ops.daily_report(cart_ops.cart_entry_join(in_months, current)).withColumn(
            "month", F.date_format("date", "yyyy-MM")
        )
        markers = months.join(rows.select("month"), "month", "left_anti").select(
            F.lit(None).cast("date").alias("date"),
            F.lit(0).cast("bigint").alias("abandoned_carts"),
            F.lit(None).cast("bigint").alias("items_abandoned"),
            F.lit(None).cast("string").alias("unbilled_value"),
            "month",
        )
        (
            rows.unionByName(markers)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**ATOMIC_COMMIT)
            .partitionBy("month")
            .parquet(report_path)
        )
        log.maybe_compact(spark, batch_id, compact_every)

    writer = lines.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    run_stream(writer, continuous)
    stored = read_if_present(spark, report_path, schema=_schema(spark, REPORT_DDL))
    if stored is None:
        stored = spark.createDataFrame([], REPORT_DDL)
    return stored.where(F.col("abandoned_carts") > 0).select(
        "date", "abandoned_carts", "items_abandoned", "unbilled_value"
    )


# ---------------------------------------------------------------- league


def standings_from_stream(
    spark: SparkSession,
    games: DataFrame,
    teams: DataFrame,
    store: str,
    checkpoint: str,
    continuous: bool = False,
) -> DataFrame:
    """League standings kept current from a stream of match rows.

    Each ``Jogo_id`` is counted once across the whole stream (streaming
    de-duplication keeps the seen keys in the state store).  The points are
    a streaming aggregation by team whose complete result replaces the stored
    table on every micro-batch.  Names are looked up when the standings are
    read, so a renamed team keeps its points; teams not in ``teams`` are left
    out.
    """
    home, away = F.col("Gols_mandante"), F.col("Gols_Visitante")
    scored = games.dropDuplicates(["Jogo_id"]).withColumns(
        {
            "home_points": league.side_points(home, away, league.WIN, league.DRAW, league.LOSS),
            "away_points": league.side_points(away, home, league.WIN, league.DRAW, league.LOSS),
        }
    )
    table = league.sides(scored).groupBy("team_id").agg(F.sum("points").alias("points"))
    path = f"{store}/standings"

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").options(**ATOMIC_COMMIT).parquet(path)

    writer = (
        table.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
    )
    run_stream(writer, continuous)
    stored = read_if_present(spark, path, schema=_schema(spark, "team_id bigint, points bigint"))
    if stored is None:
        stored = spark.createDataFrame([], "team_id bigint, points bigint")
    names = teams.select(F.col("Time_id").alias("team_id"), F.col("Time_nome").alias("team_name"))
    return stored.join(names, "team_id").select("team_id", "team_name", "points").orderBy(F.col("points").desc(), "team_id")


# ----------------------------------------------------------- commissions

CROSSING_DDL = (
    "vendedor string, pagamento_id bigint, paid_on date, running_total decimal(30,4), "
    "payments_needed bigint"
)


def crossings_from_stream(
    spark: SparkSession,
    commissions: DataFrame,
    store: str,
    checkpoint: str,
    threshold: float = 1024,
    continuous: bool = False,
    compact_every: int | None = 50,
) -> DataFrame:
    """Each seller's first payment reaching ``threshold``, kept current from a payment stream.

    Per micro-batch: store the payments, then recompute the crossing of
    every seller the batch paid from all of that seller's stored payments
    (a late payment dated earlier can move the crossing), and log the
    answer per seller.  The result is the newest answer per seller.
    """
    pays = KeyedLog(f"{store}/payments", _schema(spark, SCHEMAS["commissions"]), "pagamento_id")
    answers = KeyedLog(f"{store}/crossings", _schema(spark, CROSSING_DDL), "vendedor")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        pays.write(batch.dropDuplicates(["pagamento_id"]), batch_id)
        sellers = batch.select("vendedor").distinct()
        theirs = pays.read(spark).drop("batch_id").join(sellers, "vendedor", "left_semi")
        found = payments.threshold_crossing(payments.payments(theirs), threshold)
        answers.write(sellers.join(found, "vendedor", "left"), batch_id)
        pays.maybe_compact(spark, batch_id, compact_every)
        answers.maybe_compact(spark, batch_id, compact_every)

    writer = commissions.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    run_stream(writer, continuous)
    return answers.latest(spark).where(F.col("pagamento_id").isNotNull())
