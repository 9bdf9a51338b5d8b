"""DuckDB restatements of the hierarchy jobs that need no recursion, used to test them."""

from __future__ import annotations

from recordclean.plans.clean_sql import over_clean

ORPHAN_MANAGER_REFS_SQL = over_clean(
    """SELECT manager_id, COUNT(*) AS reports FROM clean WHERE manager_id IS NOT NULL
    AND manager_id NOT IN (SELECT employee_id FROM clean WHERE employee_id IS NOT NULL) GROUP BY manager_id"""
)

_NODES = """, nodes AS (SELECT employee_id, MIN(manager_id) AS manager_id FROM clean WHERE employee_id IS NOT NULL GROUP BY employee_id)
"""

DIRECT_REPORTS_COUNT_SQL = over_clean(
    _NODES + "SELECT manager_id, COUNT(*) AS direct_reports FROM nodes WHERE manager_id IS NOT NULL GROUP BY manager_id"
)

TOP_MANAGERS_BY_SPAN_SQL = over_clean(
    _NODES
    + """SELECT row_number() OVER (ORDER BY direct_reports DESC, manager_id)::INTEGER AS rank, manager_id, direct_reports
    FROM (SELECT manager_id, COUNT(*) AS direct_reports FROM nodes WHERE manager_id IS NOT NULL GROUP BY manager_id)
    ORDER BY rank LIMIT 20"""
)

# The management graph: one node per clean id, its least manager id and the salary of
# the row chosen the same way; then every id's upward walk by recursion.
_WALK = """, nodes AS (
    SELECT employee_id AS id, MIN(manager_id) AS mgr,
      arg_min_null(salary, struct_pack(a := manager_id IS NULL, b := coalesce(manager_id, 0),
                                       c := salary IS NULL, d := -coalesce(salary, 0))) AS salary
    FROM clean WHERE employee_id IS NOT NULL GROUP BY employee_id),
walk AS (
  WITH RECURSIVE w(id, cur, chain, done, cyc) AS (
    SELECT id, id, []::INTEGER[], false, false FROM nodes
    UNION ALL
    SELECT w.id, n.mgr,
      CASE WHEN n.mgr IS NULL OR n.mgr = w.id OR list_contains(w.chain, n.mgr) THEN w.chain ELSE list_append(w.chain, n.mgr) END,
      n.mgr IS NULL OR n.mgr = w.id OR list_contains(w.chain, n.mgr) OR m.id IS NULL,
      n.mgr IS NOT NULL AND (n.mgr = w.id OR list_contains(w.chain, n.mgr))
    FROM w JOIN nodes n ON n.id = w.cur LEFT JOIN nodes m ON m.id = n.mgr
    WHERE NOT w.done)
  SELECT id, chain, cyc FROM w WHERE done)
"""

REPORTING_CHAIN_SQL = over_clean(_WALK + "SELECT id AS employee_id, chain, cyc AS cycle FROM walk")

REPORTING_DEPTH_SQL = over_clean(
    _WALK
    + """SELECT id AS employee_id,
      CASE WHEN NOT cyc THEN len(chain) END::INTEGER AS depth,
      CASE WHEN NOT cyc THEN coalesce(chain[-1], id) END AS top_id,
      cyc AS in_cycle_path FROM walk"""
)

MANAGER_CYCLES_SQL = over_clean(
    _WALK
    + """SELECT w.id AS employee_id, least(w.id, coalesce(list_min(w.chain), w.id)) AS cycle_id,
      (len(w.chain) + 1)::INTEGER AS cycle_length
    FROM walk w JOIN nodes n ON n.id = coalesce(w.chain[-1], w.id)
    WHERE w.cyc AND n.mgr = w.id"""
)

_PAIRS = """, pairs AS (
    SELECT w.id AS e, u.m AS manager_id, u.pos FROM walk w,
    unnest(w.chain) WITH ORDINALITY AS u(m, pos))
"""

ORG_HEADCOUNT_ROLLUP_SQL = over_clean(
    _WALK + _PAIRS + """SELECT manager_id, COUNT(*) AS total_reports, COUNT(*) FILTER (pos = 1) AS direct_reports
    FROM pairs GROUP BY manager_id"""
)

ORG_SALARY_COST_ROLLUP_SQL = over_clean(
    _WALK + _PAIRS + """SELECT p.manager_id, COUNT(*) AS total_reports, SUM(coalesce(n.salary, 0))::DECIMAL(20,2) AS salary_total
    FROM pairs p JOIN nodes n ON n.id = p.e GROUP BY p.manager_id"""
)

HEADCOUNT_BY_LEVEL_SQL = over_clean(
    _WALK
    + """SELECT CASE WHEN NOT w.cyc THEN len(w.chain) END::INTEGER AS level, COUNT(*) AS employees,
      COUNT(*) FILTER (EXISTS (SELECT 1 FROM nodes r WHERE r.mgr = w.id)) AS managers,
      CAST(((2 * CAST(SUM(n.salary) * 100 AS HUGEINT) + NULLIF(COUNT(n.salary), 0)) // (2 * NULLIF(COUNT(n.salary), 0))) / 100.0
        AS DECIMAL(12,2)) AS avg_salary
    FROM walk w JOIN nodes n ON n.id = w.id GROUP BY 1"""
)

MANAGER_PAY_GAP_SQL = over_clean(
    _NODES.replace("MIN(manager_id) AS manager_id", "MIN(manager_id) AS manager_id, "
                   "arg_min_null(salary, struct_pack(a := manager_id IS NULL, b := coalesce(manager_id, 0), "
                   "c := salary IS NULL, d := -coalesce(salary, 0))) AS salary")
    + """SELECT r.manager_id, m.salary AS manager_salary, COUNT(*) AS reports, AVG(r.salary::DOUBLE) AS reports_avg,
      m.salary::DOUBLE - AVG(r.salary::DOUBLE) AS gap
    FROM nodes r JOIN nodes m ON m.employee_id = r.manager_id
    WHERE r.manager_id <> r.employee_id GROUP BY r.manager_id, m.salary"""
)
