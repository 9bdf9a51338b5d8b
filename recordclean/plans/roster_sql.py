"""DuckDB restatements of the roster jobs, used to test them."""

from __future__ import annotations

from recordclean.plans.clean_sql import initcap_sql, over_clean, strict_date_sql

_SALARY = (
    "coalesce(TRY_CAST(TRY_CAST(regexp_replace(salary, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) AS BIGINT), 50000)"
)

ROSTER_REPAIR_PROFILE_SQL = f"""
SELECT employee_id, first_name, last_name,
  CASE WHEN email IS NULL OR email = '' THEN 'unknown@company.com' ELSE email END AS email,
  department, {_SALARY} AS salary, hire_date, manager_id, status,
  concat_ws(' ', first_name, last_name) AS full_name,
  CASE WHEN {_SALARY} < 60000 THEN 'Junior' WHEN {_SALARY} <= 80000 THEN 'Mid' ELSE 'Senior' END AS salary_band,
  floor(datediff('day', {strict_date_sql('hire_date')}, DATE '2027-01-01') / 365.25)::INTEGER AS experience_years,
  TIMESTAMP '2027-01-01 00:00:00' AS processed_at,
  (employee_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND hire_date IS NOT NULL
   AND coalesce({strict_date_sql('hire_date')} <= DATE '2027-01-01', true)) AS is_valid
FROM roster_extract WHERE lower(trim(status, ' ')) = 'active'
"""

UNIFIED_STAFF_DIRECTORY_SQL = over_clean(
    f"""SELECT 'hris' AS source, employee_id::VARCHAR AS staff_id, full_name, email, department, salary, salary_band,
      {initcap_sql("trim(status, ' ')")} AS status, hire_date FROM clean
    UNION ALL
    SELECT 'roster', upper(trim(employee_id, ' ')), full_name, email, department, salary::DECIMAL(10,2), salary_band,
      {initcap_sql("trim(status, ' ')")}, {strict_date_sql('hire_date')} FROM ({ROSTER_REPAIR_PROFILE_SQL})"""
)

CROSS_SOURCE_EMAIL_MATCHES_SQL = over_clean(
    """, l AS (SELECT lower(trim(email, ' ')) AS e, employee_id, department AS d FROM clean),
    r AS (SELECT DISTINCT * FROM roster_extract),
    r2 AS (SELECT lower(trim(email, ' ')) AS e, upper(trim(employee_id, ' ')) AS roster_id, department AS d FROM r)
    SELECT l.e AS email, l.employee_id, r2.roster_id,
      CASE WHEN l.d IS NOT NULL AND r2.d IS NOT NULL THEN lower(trim(l.d, ' ')) = lower(trim(r2.d, ' ')) END AS same_department
    FROM l JOIN r2 ON l.e = r2.e WHERE l.e <> '' AND l.e <> 'unknown@company.com'"""
)

ROSTER_ID_COLLISIONS_SQL = """
SELECT upper(trim(employee_id, ' ')) AS roster_id, COUNT(DISTINCT employee_id) AS spellings, COUNT(*) AS rows,
  COUNT(DISTINCT struct_pack(f := first_name, l := last_name)) AS people
FROM roster_extract GROUP BY 1
HAVING COUNT(DISTINCT struct_pack(a := employee_id, b := first_name, c := last_name, d := email, e := department,
  f := salary, g := hire_date, h := manager_id, i := status)) >= 2
"""
