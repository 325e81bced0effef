"""Column expressions used across jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,4)"
MONEY_SUM = "decimal(30,4)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """Exact money: a double or float as ``decimal(20,4)``, rounded half up.

    Sums of decimals do not depend on partition order, unlike sums of
    doubles.  Values too large for the type become NULL instead of failing.
    """
    return _c(col).try_cast(MONEY)


def whole(col: Column | str) -> Column:
    """A double holding an integer (ids, quantities) as bigint, truncated toward zero."""
    return _c(col).try_cast("bigint")


def whole_text(col: Column | str) -> Column:
    """An integral double printed as a plain integer, never in exponent form."""
    return whole(col).cast("string")


def money_text(col: Column | str) -> Column:
    """Money printed with four decimals, such as ``4858.2000``."""
    return money(col).cast("string")


def thousands_half_even(col: Column | str) -> Column:
    """Two decimals with comma thousands separators, ties to even (1200.625 -> 1,200.62)."""
    return F.format_number(_c(col), 2)


def thousands_half_up(col: Column | str) -> Column:
    """Two decimals with comma thousands separators, ties away from zero (0.125 -> 0.13)."""
    return F.format_number(F.round(_c(col), 2), 2)


def month_text(col: Column | str) -> Column:
    """Calendar month of a timestamp or date as ``yyyy-MM``."""
    return F.date_format(_c(col), "yyyy-MM")


def month_index(col: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1); consecutive months differ by 1."""
    c = _c(col)
    return F.year(c) * 12 + F.month(c) - 1


def strict_date(col: Column | str) -> Column:
    """Text that is exactly a real ``yyyy-MM-dd`` date, as a date; NULL otherwise.

    Rejects other layouts (``dd/MM/yyyy``), appended times of day, empty text
    and impossible dates such as ``2021-02-31``.
    """
    c = _c(col)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")),
    )


def blank_if_null(col: Column | str) -> Column:
    """Text of a value, or the empty string for NULL (keeps field positions in exports)."""
    return F.coalesce(_c(col).cast("string"), F.lit(""))


def normalised_text(col: Column | str) -> Column:
    """Text compared without case or surrounding white space.

    Each character is lowered by itself, so a letter's form doesn't depend on
    its place in the word, and the dotted capital I becomes a plain i.
    """
    trimmed = F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")
    return F.array_join(F.transform(F.split(F.replace(trimmed, F.lit("İ"), F.lit("i")), ""), F.lower), "")


@cache
def _accented() -> tuple[str, str]:
    """All letters that decompose into one letter and accents, and those letters."""
    found = {}
    for char in map(chr, range(0xC0, sys.maxunicode)):
        parts = unicodedata.normalize("NFD", char)
        if len(parts) > 1 and all(unicodedata.category(c) == "Mn" for c in parts[1:]):
            found[char] = parts[0]
    return "".join(found), "".join(found.values())


def normalised_name(col: Column | str) -> Column:
    """A person's name compared without accents, case, outer white space and differences in inner white space."""
    plain = F.regexp_replace(F.translate(_c(col), *_accented()), r"\p{Mn}", "")
    return F.regexp_replace(normalised_text(plain), r"(?U)\s+", " ")
