"""Every version of a row with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.cleaning import drop_incomplete


def version_history(rows: DataFrame, key: str = "PK", changed: str = "modifiedTS", required: tuple[str, ...] = ()) -> DataFrame:
    """The distinct rows of ``rows`` with ``version`` and ``valid_to``.

    A version is valid from ``changed`` (inclusive) until ``valid_to``, the
    next later ``changed`` of its key (exclusive); the latest has none.
    Different rows of one key with the same ``changed`` share both values.
    Rows without a key, a ``changed`` or a ``required`` value are left out.

    The rows are dealt out by key once; repeats are dropped and versions
    numbered where they lie.
    """
    by_key = Window.partitionBy(key).orderBy(changed)
    complete = drop_incomplete(rows, dict.fromkeys((key, changed, *required)))
    distinct = complete.repartition(key).distinct()
    later = F.expr(
        f"min(`{changed}`) OVER (PARTITION BY `{key}` ORDER BY `{changed}` "
        "RANGE BETWEEN INTERVAL '0.000001' SECOND FOLLOWING AND UNBOUNDED FOLLOWING)"
    )
    return distinct.withColumns({"version": F.dense_rank().over(by_key), "valid_to": later})


def valid_at(history: DataFrame, moment, changed: str = "modifiedTS") -> DataFrame:
    """The rows of a version history that were valid at ``moment`` (a column or a datetime)."""
    at = moment if hasattr(moment, "alias") else F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col(changed) <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
