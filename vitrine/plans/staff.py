"""Staff hierarchy jobs over the ``employees`` table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import hierarchy as ops
from vitrine.sources.tables import read_table


def _employees(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "employees")


def hierarchy_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every direct and indirect boss of each employee with the levels between them."""
    return ops.closure(_employees(spark, base), max_depth=100)


def nearest_qualifying_boss(spark: SparkSession, base: str) -> DataFrame:
    """For every employee, the nearest boss earning at least double."""
    return ops.nearest_qualifying_boss(_employees(spark, base))


def direct_manager(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's name beside their direct manager's name."""
    return ops.direct_manager(_employees(spark, base))


def employee_level(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's level below the top of their chain and the top person."""
    return ops.employee_level(_employees(spark, base))


def org_span_and_cost(spark: SparkSession, base: str) -> DataFrame:
    """Direct and indirect reports and their salary cost per employee."""
    return ops.span_and_cost(_employees(spark, base))


def hierarchy_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Self-managers, cycles and managers missing from the staff table."""
    return ops.anomalies(_employees(spark, base))


def manager_salary_inversions(spark: SparkSession, base: str) -> DataFrame:
    """Employees who earn more than their direct manager."""
    return ops.salary_inversions(_employees(spark, base))


def manager_span_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Managers with more direct reports than 95% of all managers, with their chain of bosses."""
    return ops.span_outliers(_employees(spark, base))


def qualifying_boss(spark: SparkSession, base: str) -> DataFrame:
    """For every employee, the smallest-id boss earning at least double."""
    return ops.smallest_id_qualifying_boss(_employees(spark, base))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables registered as views under their own names.
# The walk keeps its path and stops expanding from an id it has seen before.

_WALK = """WITH RECURSIVE s AS (SELECT DISTINCT ON (id) * FROM employees ORDER BY id),
w(employee_id, ancestor_id, depth, path) AS (
  SELECT id, lider_id, 1, [id, lider_id] FROM s WHERE lider_id IS NOT NULL
  UNION ALL
  SELECT w.employee_id, s.lider_id, w.depth + 1, list_append(w.path, s.lider_id)
  FROM w JOIN s ON s.id = w.ancestor_id
  WHERE s.lider_id IS NOT NULL
    AND NOT list_contains(list_slice(w.path, 1, len(w.path) - 1), w.ancestor_id)
),
cl AS (SELECT employee_id, ancestor_id, min(depth)::INTEGER AS depth FROM w GROUP BY 1, 2)"""

HIERARCHY_CLOSURE_SQL = f"""{_WALK}
SELECT employee_id, ancestor_id, depth FROM cl
"""

_QUALIFYING = f"""{_WALK},
q AS (SELECT cl.* FROM cl JOIN s e ON e.id = cl.employee_id JOIN s b ON b.id = cl.ancestor_id
      WHERE e.salario IS NOT NULL AND b.salario IS NOT NULL AND b.salario >= 2 * e.salario::BIGINT)"""

NEAREST_QUALIFYING_BOSS_SQL = f"""{_QUALIFYING},
best AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY depth) = 1)
SELECT s.id AS employee_id, best.ancestor_id AS boss_id, best.depth FROM s LEFT JOIN best
  ON best.employee_id = s.id
"""

QUALIFYING_BOSS_SQL = f"""{_QUALIFYING}
SELECT s.id AS employee_id, min(q.ancestor_id) AS boss_id FROM s LEFT JOIN q ON q.employee_id = s.id
GROUP BY 1 ORDER BY 1
"""

DIRECT_MANAGER_SQL = """WITH s AS (SELECT DISTINCT ON (id) * FROM employees ORDER BY id)
SELECT e.id AS employee_id, e.nome AS employee, e.lider_id AS manager_id, m.nome AS manager
FROM s e LEFT JOIN s m ON m.id = e.lider_id
"""

EMPLOYEE_LEVEL_SQL = f"""{_WALK},
last AS (SELECT employee_id, arg_max(ancestor_id, depth) AS top, max(depth) AS steps FROM cl GROUP BY 1)
SELECT s.id AS employee_id,
       CASE WHEN s.lider_id IS NULL THEN 0 WHEN r.id IS NOT NULL THEN last.steps END::INTEGER AS level,
       CASE WHEN s.lider_id IS NULL THEN s.id WHEN r.id IS NOT NULL THEN last.top END AS root_id
FROM s LEFT JOIN last ON last.employee_id = s.id
LEFT JOIN s r ON r.id = last.top AND r.lider_id IS NULL
"""

ORG_SPAN_AND_COST_SQL = f"""{_WALK},
d AS (SELECT lider_id, count(DISTINCT id) AS n FROM s WHERE lider_id IS NOT NULL GROUP BY 1),
b AS (SELECT cl.ancestor_id, count(DISTINCT cl.employee_id) AS n, sum(coalesce(e.salario, 0))::BIGINT AS cost
      FROM cl JOIN s e ON e.id = cl.employee_id WHERE cl.employee_id <> cl.ancestor_id GROUP BY 1)
SELECT s.id AS employee_id, coalesce(d.n, 0) AS direct_reports, coalesce(b.n, 0) AS total_reports,
       coalesce(b.cost, 0)::BIGINT AS reports_salary
FROM s LEFT JOIN d ON d.lider_id = s.id LEFT JOIN b ON b.ancestor_id = s.id
"""

HIERARCHY_ANOMALIES_SQL = f"""{_WALK}
SELECT id AS employee_id, 'self_manager' AS kind, lider_id FROM s WHERE lider_id = id
UNION ALL
SELECT id, 'missing_manager', lider_id FROM s
WHERE lider_id IS NOT NULL AND lider_id NOT IN (SELECT id FROM s)
UNION ALL
SELECT cl.employee_id, 'cycle', s.lider_id FROM cl JOIN s ON s.id = cl.employee_id
WHERE cl.employee_id = cl.ancestor_id AND cl.depth >= 2
"""

MANAGER_SALARY_INVERSIONS_SQL = """WITH s AS (SELECT DISTINCT ON (id) * FROM employees ORDER BY id)
SELECT e.id AS employee_id, m.id AS manager_id, e.salario AS salary, m.salario AS manager_salary,
       e.salario - m.salario AS gap
FROM s e JOIN s m ON m.id = e.lider_id
WHERE e.lider_id <> e.id AND e.salario IS NOT NULL AND m.salario IS NOT NULL AND e.salario > m.salario
"""

MANAGER_SPAN_OUTLIERS_SQL = f"""{_WALK},
d AS (SELECT lider_id AS manager_id, count(*) AS n FROM s WHERE lider_id IN (SELECT id FROM s) GROUP BY 1),
l AS (SELECT min(n) AS span_limit FROM (SELECT n, count(*) OVER (ORDER BY n) AS upto, count(*) OVER () AS total FROM d)
      WHERE upto * 100 >= total * 95)
SELECT d.manager_id, d.n AS direct_reports, l.span_limit,
       coalesce(list(cl.ancestor_id ORDER BY cl.depth) FILTER (cl.ancestor_id IS NOT NULL), []) AS chain
FROM d JOIN l ON d.n > l.span_limit
LEFT JOIN cl ON cl.employee_id = d.manager_id AND cl.ancestor_id <> d.manager_id AND cl.ancestor_id IN (SELECT id FROM s)
GROUP BY 1, 2, 3
"""
