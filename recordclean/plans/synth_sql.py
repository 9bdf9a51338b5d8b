"""DuckDB restatement of the dirty-record synthesis from ``orders``, used to test it."""

from __future__ import annotations

from recordclean.sources.synthetic import DirtProfile


def _list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


_P = DirtProfile()

SYNTHESIZE_DIRTY_EMPLOYEES_SQL = f"""
SELECT
  CASE WHEN k % 499 = 498 THEN NULL WHEN k % 37 = 36 THEN (1000 + k)::VARCHAR ELSE (1001 + k)::VARCHAR END AS employee_id,
  CASE WHEN k % 211 = 0 THEN NULL ELSE {_list(_P.first_names)}[k % 7 + 1] END AS first_name,
  CASE WHEN k % 223 = 0 THEN NULL ELSE {_list(_P.last_names)}[k % 5 + 1] END AS last_name,
  CASE WHEN k % 11 = 0 THEN NULL WHEN k % 11 = 1 THEN loc WHEN k % 11 = 2 THEN loc || '@host'
       ELSE loc || '@' || {_list(_P.domains)}[k % 4 + 1] END AS email,
  CASE WHEN k % 227 = 0 THEN NULL WHEN k % 229 = 0 THEN 'n/a' ELSE strftime(d, '%Y-%m-%d') END AS hire_date,
  'Role ' || (c % 10)::VARCHAR AS job_title,
  {_list(_P.departments)}[c % 7 + 1] AS department,
  CASE WHEN k % 97 = 0 THEN NULL WHEN k % 89 = 0 THEN 'NULL'
       ELSE CASE (k % 13) % 4 WHEN 0 THEN amt::VARCHAR WHEN 1 THEN '$' || amt::VARCHAR
                              WHEN 2 THEN format('{{:,}}', amt) ELSE '$' || format('{{:,}}', amt) END END AS salary,
  CASE WHEN k % 19 = 0 THEN NULL ELSE (1001 + k % 29)::VARCHAR END AS manager_id,
  CASE WHEN k % 31 = 0 THEN NULL ELSE (k % 900 + 1)::VARCHAR || ' Test St' END AS address,
  'City ' || (c % 50)::VARCHAR AS city,
  CASE WHEN k % 241 = 0 THEN 'TEXAS' ELSE {_list(_P.states)}[c % 3 + 1] END AS state,
  CASE WHEN k % 47 = 0 THEN NULL ELSE lpad(((k * 31) % 100000)::VARCHAR, 5, '0') END AS zip_code,
  strftime(DATE '1941-04-01' + ((k * 131) % 14610)::INTEGER, '%Y-%m-%d') AS birth_date,
  CASE WHEN k % 251 = 0 THEN NULL ELSE {_list(_P.statuses)}[(k % 17) % 6 + 1] END AS status,
  k AS record_order
FROM (
  SELECT o_orderkey AS k, o_custkey AS c, o_orderdate AS d,
    'User' || (CASE WHEN o_orderkey % 101 = 100 THEN o_orderkey - 4 ELSE o_orderkey END)::VARCHAR AS loc,
    CASE WHEN o_orderkey % 233 = 0 THEN 50000 WHEN o_orderkey % 239 = 0 THEN 80000
         ELSE 35000 + (o_orderkey * 7919) % 115001 END AS amt
  FROM orders)
"""
