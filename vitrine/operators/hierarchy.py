"""Staff hierarchy: bosses of bosses, levels, spans and broken reporting lines.

Every employee has at most one manager (``lider_id``), so the bosses of an
employee form a single walk upward.  ``closure`` lists every (employee,
boss) pair of those walks with the smallest number of steps, using pointer
doubling: after round ``k`` each employee knows its ancestor exactly
``2**k`` steps up, and the pairs at distances ``2**k + 1 .. 2**(k+1)`` come
from one join of those jump pointers with the pairs already known.  A chain
of depth D takes about log2(D) rounds, the total work stays proportional to
the number of output pairs, and every round is checkpointed to the shared
checkpoint folder, so the plan never grows and a lost executor costs at
most one round.

Walks stop at a NULL manager, after a manager id that is not in the table,
or when an id repeats; an employee on a cycle is therefore its own boss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpoint, materialize


class HierarchyTooDeep(RuntimeError):
    """A reporting chain is longer than the allowed depth."""


def staff(employees: DataFrame) -> DataFrame:
    """One row per employee ``id`` (repeated rows are exact copies)."""
    return employees.dropDuplicates(["id"])


def closure(employees: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every direct and indirect boss: ``employee_id, ancestor_id, depth``.

    A manager id absent from the table is listed (it ends the walk).  Raises
    ``HierarchyTooDeep`` when a walk is longer than ``max_depth`` steps, if given,
    instead of returning partial rows.

    Round ``k`` joins each employee's ancestor exactly ``step = 2**k`` up
    with the pairs already known for that ancestor, which yields the
    distances ``step + 1 .. 2 * step``; pairs already known are repeats of a
    cycle and are dropped.  The next jump pointer is the new pair at depth
    exactly ``2 * step``: when that node is a repeat the walk has nothing
    new left, so no pointer is needed.
    """
    edges = staff(employees).where(F.col("lider_id").isNotNull()).select(
        F.col("id").alias("employee_id"), F.col("lider_id").alias("ancestor_id")
    )
    parts = [checkpoint(edges.withColumn("depth", F.lit(1)))]
    jump = parts[0].select("employee_id", F.col("ancestor_id").alias("via"))
    step = 1
    while True:
        known = reduce(DataFrame.unionByName, parts)
        reach = known.select(
            F.col("employee_id").alias("via"), "ancestor_id", F.col("depth").alias("_d")
        )
        fresh = (
            jump.join(reach, "via")
            .select("employee_id", "ancestor_id", (F.col("_d") + F.lit(step)).cast("int").alias("depth"))
            .join(known.select("employee_id", "ancestor_id"), ["employee_id", "ancestor_id"], "left_anti")
        )
        fresh, seen = materialize(fresh, F.max("depth").alias("deepest"))
        deepest = seen["deepest"]
        if deepest is None:
            return known
        if max_depth is not None and deepest > max_depth:
            raise HierarchyTooDeep(f"a reporting chain is deeper than {max_depth} levels")
        parts.append(fresh)
        step *= 2
        jump = fresh.where(F.col("depth") == step).select(
            "employee_id", F.col("ancestor_id").alias("via")
        )


def _salaries(s: DataFrame, key: str, alias: str) -> DataFrame:
    return s.select(F.col("id").alias(key), F.col("salario").alias(alias))


def _qualifying(employees: DataFrame, pairs: DataFrame, ratio: int) -> DataFrame:
    """Closure pairs whose boss is in the table and earns at least ``ratio`` times as much."""
    s = staff(employees)
    q = pairs.join(_salaries(s, "employee_id", "_e_sal"), "employee_id").join(
        _salaries(s, "ancestor_id", "_b_sal"), "ancestor_id"
    )
    return q.where(
        F.col("_e_sal").isNotNull()
        & F.col("_b_sal").isNotNull()
        & (F.col("_b_sal").cast("bigint") >= F.lit(ratio) * F.col("_e_sal").cast("bigint"))
    )


def nearest_qualifying_boss(employees: DataFrame, ratio: int = 2, pairs: DataFrame | None = None) -> DataFrame:
    """Per employee, the nearest boss earning at least ``ratio`` times as much (or NULLs)."""
    pairs = closure(employees) if pairs is None else pairs
    q = _qualifying(employees, pairs, ratio)
    w = Window.partitionBy("employee_id").orderBy("depth", "ancestor_id")
    best = q.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "employee_id", F.col("ancestor_id").alias("boss_id"), "depth"
    )
    ids = staff(employees).select(F.col("id").alias("employee_id"))
    return ids.join(best, "employee_id", "left")


def smallest_id_qualifying_boss(
    employees: DataFrame, ratio: int = 2, pairs: DataFrame | None = None
) -> DataFrame:
    """Per employee, the smallest id among bosses earning at least ``ratio`` times as much."""
    pairs = closure(employees) if pairs is None else pairs
    q = _qualifying(employees, pairs, ratio)
    best = q.groupBy("employee_id").agg(F.min("ancestor_id").alias("boss_id"))
    ids = staff(employees).select(F.col("id").alias("employee_id"))
    return ids.join(best, "employee_id", "left").orderBy("employee_id")


def direct_manager(employees: DataFrame) -> DataFrame:
    """Each employee's name beside their direct manager's name."""
    s = staff(employees)
    boss = s.select(F.col("id").alias("_m"), F.col("nome").alias("manager"))
    return s.join(boss, s["lider_id"] == boss["_m"], "left").select(
        F.col("id").alias("employee_id"),
        F.col("nome").alias("employee"),
        F.col("lider_id").alias("manager_id"),
        "manager",
    )


def chain_ends(employees: DataFrame) -> DataFrame:
    """Where each employee's walk upward ends: ``id, lider_id, top, steps, ended``.

    ``top`` is the employee without a manager that is reached after
    ``steps``, or NULL if the walk leaves the table.  Walks that run in
    circles have not ``ended``; their ``top`` lies some steps further up.

    There is one row per employee.  In each round an open walk takes over
    the steps that its ``top`` has made so far, so walks double in length;
    a round in which none ends leaves only the circles.
    """
    known = checkpoint(
        staff(employees).select(
            "id",
            "lider_id",
            F.coalesce("lider_id", "id").alias("top"),
            F.col("lider_id").isNotNull().cast("int").alias("steps"),
            F.col("lider_id").isNull().alias("ended"),
        )
    )
    while True:
        walks, found = materialize(_further(known), F.count_if("ended").alias("ended"))
        known = known.where("ended").unionByName(walks)
        if not found["ended"]:
            return known


def _further(known: DataFrame) -> DataFrame:
    """The open walks of ``known``, each continued by the walk of its ``top``."""
    via = known.select(
        F.col("id").alias("_via"), F.col("top").alias("_top"), F.col("steps").alias("_steps"), F.col("ended").alias("_ended")
    )
    return known.where("NOT ended").join(via, F.col("top") == F.col("_via"), "left").select(
        "id",
        "lider_id",
        F.col("_top").alias("top"),
        (F.col("steps") + F.col("_steps")).alias("steps"),
        F.coalesce("_ended", F.lit(True)).alias("ended"),
    )


def on_circles(walks: DataFrame) -> DataFrame:
    """The employees that are their own boss, by ``id``, among walks that never end.

    Walks from below a circle run into it sooner or later.  Once going twice
    as far reaches no fewer employees, all that are reached lie on circles.
    """
    reached = None
    while True:
        tops = walks.select(F.col("top").alias("id")).distinct()
        before, reached = reached, tops.count()
        if reached in (0, before):
            return tops
        walks = checkpoint(_further(walks))


def employee_level(employees: DataFrame) -> DataFrame:
    """Steps from each employee up to the top of their chain, and the top person's id.

    NULL for employees whose walk meets a missing manager or a cycle.
    """
    arrived = F.col("ended") & F.col("top").isNotNull()
    return chain_ends(employees).select(
        F.col("id").alias("employee_id"),
        F.when(arrived, F.col("steps")).alias("level"),
        F.when(arrived, F.col("top")).alias("root_id"),
    )


def span_and_cost(employees: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Direct reports, all reports below and their salary cost, per employee."""
    pairs = closure(employees) if pairs is None else pairs
    s = staff(employees)
    below = (
        pairs.where(F.col("employee_id") != F.col("ancestor_id"))
        .join(_salaries(s, "employee_id", "_sal"), "employee_id")
        .groupBy("ancestor_id")
        .agg(
            F.count(F.lit(1)).alias("total_reports"),
            F.sum(F.coalesce(F.col("_sal").cast("bigint"), F.lit(0))).alias("reports_salary"),
        )
    )
    direct = (
        s.where(F.col("lider_id").isNotNull())
        .groupBy(F.col("lider_id").alias("_boss"))
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        s.join(direct, s["id"] == direct["_boss"], "left")
        .join(below, s["id"] == below["ancestor_id"], "left")
        .select(
            F.col("id").alias("employee_id"),
            F.coalesce("direct_reports", zero).alias("direct_reports"),
            F.coalesce("total_reports", zero).alias("total_reports"),
            F.coalesce("reports_salary", zero).alias("reports_salary"),
        )
    )


def anomalies(employees: DataFrame) -> DataFrame:
    """Self-managers, employees on cycles of two or more, and managers missing from the table."""
    s = staff(employees).select("id", "lider_id")
    self_managed = s.where(F.col("lider_id") == F.col("id")).select(
        F.col("id").alias("employee_id"), F.lit("self_manager").alias("kind"), "lider_id"
    )
    missing = (
        s.where(F.col("lider_id").isNotNull())
        .join(s.select(F.col("id").alias("_known")), F.col("lider_id") == F.col("_known"), "left_anti")
        .select(F.col("id").alias("employee_id"), F.lit("missing_manager").alias("kind"), "lider_id")
    )
    circling = chain_ends(employees).where("NOT ended")
    cyclic = (
        circling.where(F.col("lider_id") != F.col("id"))
        .join(on_circles(circling), "id", "left_semi")
        .select(F.col("id").alias("employee_id"), F.lit("cycle").alias("kind"), "lider_id")
    )
    return self_managed.unionByName(missing).unionByName(cyclic)


def salary_inversions(employees: DataFrame) -> DataFrame:
    """Employees earning strictly more than their (present, different) direct manager."""
    s = staff(employees)
    boss = s.select(F.col("id").alias("manager_id"), F.col("salario").alias("manager_salary"))
    return (
        s.join(boss, s["lider_id"] == boss["manager_id"], "inner")
        .where(
            (F.col("lider_id") != F.col("id"))
            & F.col("salario").isNotNull()
            & F.col("manager_salary").isNotNull()
            & (F.col("salario") > F.col("manager_salary"))
        )
        .select(
            F.col("id").alias("employee_id"),
            "manager_id",
            F.col("salario").alias("salary"),
            "manager_salary",
            (F.col("salario") - F.col("manager_salary")).alias("gap"),
        )
    )


def span_outliers(employees: DataFrame, percentile: int = 95) -> DataFrame:
    """Managers with more direct reports than ``percentile`` percent of all managers have.

    Returns ``manager_id, direct_reports, span_limit, chain``; ``chain``
    lists the manager's own bosses that are in the table, nearest first.
    """
    s = staff(employees)
    ids = s.select(F.col("id").alias("manager_id"))
    spans = (
        s.where(F.col("lider_id").isNotNull())
        .groupBy(F.col("lider_id").alias("manager_id"))
        .agg(F.count(F.lit(1)).alias("direct_reports"))
        .join(ids, "manager_id", "left_semi")
    )
    # one row per distinct span: few even for very many managers
    sizes = spans.groupBy("direct_reports").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.orderBy("direct_reports"))
    limit = (
        sizes.select("direct_reports", upto.alias("_upto"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
        .where(F.col("_upto") * 100 >= F.col("_all") * percentile)
        .agg(F.min("direct_reports"))
    )
    wide = checkpoint(spans.withColumn("span_limit", limit.scalar()).where("direct_reports > span_limit"))
    chains = (
        closure(employees)
        .withColumnRenamed("employee_id", "manager_id")
        .where(F.col("manager_id") != F.col("ancestor_id"))
        .join(wide, "manager_id", "left_semi")
        .join(ids.withColumnRenamed("manager_id", "ancestor_id"), "ancestor_id", "left_semi")
        .groupBy("manager_id")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "ancestor_id")))["ancestor_id"].alias("chain"))
    )
    return wide.join(chains, "manager_id", "left").withColumn(
        "chain", F.coalesce("chain", F.array().cast("array<bigint>"))
    )
