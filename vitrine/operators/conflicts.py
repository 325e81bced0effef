"""Staff who appear among the parties of commission payments, small slips in their names allowed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import normalised_name


def _without_one(name: str) -> Column:
    """The name, and the name without each of its characters in turn."""
    cut = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    return F.array_distinct(F.concat(F.array(name), F.transform(F.sequence(F.lit(1), F.length(name)), cut)))


def staff_among_parties(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """``party, employee_id, edits, received, paid`` for each payer or payee whose name is an employee's, or one edit away.

    ``payments`` has one row per payment with ``vendedor``, ``comprador`` and
    an exact ``amount``; ``staff`` one row per employee.  Two names that one
    inserted, deleted or replaced character tells apart agree once each has
    lost at most one character, so they meet in an equality join on those
    shortened names; no name is compared with all others.
    """
    amount = lambda own: F.coalesce(F.sum(F.when(F.col("payee") == own, F.col("amount"))), F.lit(0)).cast("decimal(30,4)")
    roles = F.array(
        *[F.struct(F.col(c).alias("name"), F.lit(payee).alias("payee")) for c, payee in (("vendedor", True), ("comprador", False))]
    )
    # spellings are summed up before they are normalised: there are far fewer of them than payments
    parties = (
        payments.select("amount", F.inline(roles))
        .groupBy("name", "payee")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("party", normalised_name("name"))
        .where("party <> ''")
        .groupBy("party")
        .agg(amount(True).alias("received"), amount(False).alias("paid"))
    )
    named = staff.select(F.col("id").alias("employee_id"), normalised_name("nome").alias("name")).where("name <> ''")
    names = named.select("name").distinct()
    close = (
        parties.select("party", F.explode(_without_one("party")).alias("_short"))
        .join(names.select("name", F.explode(_without_one("name")).alias("_short")), "_short")
        .select("party", "name")
        .distinct()
        .withColumn("edits", F.levenshtein("party", "name"))
        .where("edits <= 1")
    )
    return close.join(parties, "party").join(named, "name").select("party", "employee_id", "edits", "received", "paid")
