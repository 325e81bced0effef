"""Helpers for operators that keep all columns of their input, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct named ``row``, out of the way of an operator's own columns."""
    return F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row")


def unpacked(columns: list[str], **changed: Column) -> list[Column]:
    """The columns of a packed ``row`` again; those in ``changed`` get the given value."""
    return [changed.get(name, F.col("row").getField(name)).alias(name) for name in columns]


def some_rows(df: DataFrame, n: int) -> DataFrame:
    """About ``n`` rows of ``df``, the same ones each time, chosen by a hash of all its columns."""
    share = min(1.0, n / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(*df.columns, F.lit("some")), F.lit(1 << 30)) < share * (1 << 30))


def long_rows(spark: SparkSession) -> None:
    """Pass fewer rows at a time to Python in this session: whole texts are long, and their ids longer."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def maybe_among(rows: DataFrame, value: Column, members: DataFrame, count: int) -> DataFrame:
    """``rows`` with ``maybe``: false only if ``value``, a 64-bit hash, is not among the ``count`` hashes of ``members``.

    A join that most rows don't need can so leave them where they are.  Each
    member sets two bits of a table of about 16 bits for each, which is sent to
    every executor: 16 MB at most.  Beyond four million members more rows are
    marked without need, which costs time but changes no result.
    """
    words = 1
    while words < min(count // 4 + 1, 1 << 20):
        words *= 2
    word = lambda x: F.pmod(x, F.lit(words))
    bit = lambda x, at: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(x, at), F.lit(64)).cast("int"))
    mark = lambda x: bit(x, 32).bitwiseOR(bit(x, 48))
    name = members.columns[0]
    bits = members.select(word(F.col(name)).alias("_word"), mark(F.col(name)).alias("_mark")).groupBy("_word").agg(F.bit_or("_mark").alias("_bits"))
    found = F.col("_bits").bitwiseAND(mark(value)) == mark(value)
    return rows.join(F.broadcast(bits), word(value) == F.col("_word"), "left").withColumn("maybe", F.coalesce(found, F.lit(False))).drop("_word", "_bits")
