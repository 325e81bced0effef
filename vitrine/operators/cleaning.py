"""Ingest quality: required columns, one row per key, audit stamps, renames.

The raw shop exports repeat rows, send later versions of the same key and
sometimes lose keys or timestamps.  ``latest_per_key`` keeps the newest
version of each key with a ``row_number() = 1`` filter over a window
partitioned by the key; Spark turns that filter into a ``WindowGroupLimit``
that already drops older versions before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CleaningRule:
    """How one raw table is cleaned: its key, required columns and version order."""

    key: str
    required: tuple[str, ...]
    newest_first: tuple[str, ...]


TIMESTAMPED = ("createdTS", "modifiedTS")

# Cleaning rules of the raw shop tables: key, required columns, newest version first.
SHOP_RULES: dict[str, CleaningRule] = {
    "carts": CleaningRule("PK", TIMESTAMPED, ("modifiedTS",)),
    "cart_entries": CleaningRule("PK", TIMESTAMPED, ("modifiedTS",)),
    "addresses": CleaningRule("PK", TIMESTAMPED, ("modifiedTS",)),
    "shop_users": CleaningRule("PK", TIMESTAMPED, ("modifiedTS",)),
    "payment_modes": CleaningRule("PK", TIMESTAMPED, ("modifiedTS",)),
    "state_regions": CleaningRule("PK", TIMESTAMPED, ("modifiedTS",)),
    "payment_infos": CleaningRule("PK", (), ("createdTS",)),
    # one row per site; the smallest language key gives a stable choice
    "sites": CleaningRule("ITEMPK", (), ()),
}


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``.

    Written as a conjunction of ``IS NOT NULL`` tests, which Parquet scans
    accept as pushed filters (row groups without a value are skipped).
    """
    cols = list(columns)
    if not cols:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def latest_per_key(
    df: DataFrame,
    key: str,
    newest_first: Sequence[str] = (),
    prefer: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep one row per ``key``: the newest by ``newest_first`` (NULL lowest).

    Remaining columns break ties, so the survivor is deterministic even when
    two different rows share the newest timestamp.  ``prefer`` replaces the
    whole ordering when a caller needs another rule.
    """
    if prefer is None:
        order = [F.col(c).desc_nulls_last() for c in newest_first]
        rest = [c for c in df.columns if c != key and c not in newest_first]
        order += [F.col(c).asc_nulls_last() for c in rest]
    else:
        order = list(prefer)
    if not order:
        return df.dropDuplicates([key])
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def clean(df: DataFrame, rule: CleaningRule) -> DataFrame:
    """Drop rows missing the key or a required column, then keep the newest row per key.

    When ``df`` carries its arrival position (``_file``, ``_row``, see
    ``sources.tables.with_arrival``), versions with the same timestamp are
    decided by arrival: the later write wins.  The dedupe then reads only
    the key, the timestamps and the columns the caller uses, so Parquet
    scans stay pruned.  Without arrival columns the remaining columns
    decide, which is deterministic but reads every column.
    """
    kept = drop_incomplete(df, (rule.key, *rule.required))
    if rule.key == "ITEMPK":
        by_language = [F.col("LANGPK").asc_nulls_last(), F.col("p_name").asc_nulls_last()]
        return latest_per_key(kept, rule.key, prefer=by_language).drop("_file", "_row")
    if "_row" in df.columns and "_file" in df.columns:
        order = [F.col(c).desc_nulls_last() for c in rule.newest_first]
        order += [F.col("_file").desc(), F.col("_row").desc()]
        return latest_per_key(kept, rule.key, prefer=order).drop("_file", "_row")
    return latest_per_key(kept, rule.key, rule.newest_first)


def clean_shop_table(df: DataFrame, name: str) -> DataFrame:
    """Clean raw shop table ``name`` by its rule in ``SHOP_RULES``."""
    return clean(df, SHOP_RULES[name])


def stamp(df: DataFrame, at=None, column: str = "load_timestamp") -> DataFrame:
    """Add an audit column with the load time.

    Pass ``at`` (a datetime) to use one time for every table of a run;
    otherwise the query start time is used.
    """
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(column, value)


def prefix_columns(df: DataFrame, prefix: str, columns: Iterable[str]) -> DataFrame:
    """Rename ``columns`` to ``prefix + name`` before a join; absent names are ignored."""
    present = set(df.columns)
    return df.withColumnsRenamed({c: prefix + c for c in columns if c in present})


@dataclass(frozen=True)
class Field:
    """A column to conform: its target type, an optional date/time pattern, whether required."""

    name: str
    type: str
    pattern: str | None = None
    required: bool = True


def _typed(field: Field) -> Column:
    raw = F.col(field.name)
    if field.type == "date" and field.pattern:
        # the whole text must be the pattern: no trailing time, no other layout
        parsed = F.call_function("try_to_date", raw, F.lit(field.pattern))
        return F.when(F.date_format(parsed, field.pattern) == raw, parsed)
    if field.type.startswith("timestamp") and field.pattern:
        parsed = F.call_function("try_to_timestamp", raw, F.lit(field.pattern))
        return parsed.cast(field.type)
    return raw.try_cast(field.type)


def conform(df: DataFrame, fields: Sequence[Field], rename: dict[str, str] | None = None):
    """Type raw columns and split the rows into ``(valid, quarantine)``.

    Each field is cast to its type (dates and times parsed by their
    pattern); a value that cannot be converted becomes NULL.  A row is valid
    when every required field is present and converted.  The quarantine
    keeps the raw values plus ``reason``: the first failing field in the
    given order, as ``"<field>: missing"`` or ``"<field>: malformed"``.
    Valid rows carry the typed values, renamed by ``rename``.
    """
    typed = {f.name: _typed(f) for f in fields}
    reason = F.lit(None).cast("string")
    for f in reversed([f for f in fields if f.required]):
        reason = (
            F.when(F.col(f.name).isNull(), F.lit(f"{f.name}: missing"))
            .when(typed[f.name].isNull(), F.lit(f"{f.name}: malformed"))
            .otherwise(reason)
        )
    checked = df.withColumn("_reason", reason)
    names = rename or {}
    valid = checked.where(F.col("_reason").isNull()).select(
        *[typed[f.name].alias(names.get(f.name, f.name)) for f in fields]
    )
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        *[f.name for f in fields], F.col("_reason").alias("reason")
    )
    return valid, quarantine
