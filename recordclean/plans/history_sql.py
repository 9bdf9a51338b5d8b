"""DuckDB restatements of the history and quarantine jobs, used to test them."""

from __future__ import annotations

from recordclean.plans.clean_sql import (
    CLEAN_COLUMNS_SQL,
    CLEAN_SELECT_SQL,
    FLAG_SQL,
    REASON_SQL,
    VERSIONS_CTE,
    int_id_sql,
    over_clean,
)

_W = "PARTITION BY employee_id ORDER BY extracted_at, src_file, src_line"

SCD2_EMPLOYEE_HISTORY_SQL = VERSIONS_CTE + f"""
, marked AS (
    SELECT *, row_number() OVER ({_W}) = 1
      OR struct_pack(d := lag(department) OVER ({_W}), s := lag(salary) OVER ({_W}), m := lag(manager_id) OVER ({_W}), t := lag(status) OVER ({_W}))
         IS DISTINCT FROM struct_pack(d := department, s := salary, m := manager_id, t := status) AS start
    FROM versions)
SELECT employee_id, extracted_at AS valid_from, lead(extracted_at) OVER ({_W}) AS valid_to,
       lead(extracted_at) OVER ({_W}) IS NULL AS is_current, department, salary, manager_id, status
FROM marked WHERE start
"""

DEPARTMENT_HEADCOUNT_BY_DAY_SQL = f"""
WITH h AS ({SCD2_EMPLOYEE_HISTORY_SQL}),
d AS (
  SELECT department, valid_from::DATE AS day, 1 AS delta FROM h
  UNION ALL SELECT department, valid_to::DATE, -1 FROM h WHERE valid_to IS NOT NULL),
s AS (SELECT department, day, SUM(delta) AS delta FROM d GROUP BY ALL)
SELECT department, day, SUM(delta) OVER (PARTITION BY department ORDER BY day)::BIGINT AS headcount FROM s
"""

SALARY_CHANGE_EVENTS_SQL = VERSIONS_CTE + f"""
SELECT employee_id, changed_at, old_salary, new_salary, (new_salary::DOUBLE - old_salary::DOUBLE) / old_salary::DOUBLE * 100 AS change_pct
FROM (SELECT employee_id, extracted_at AS changed_at, lag(salary) OVER ({_W}) AS old_salary, salary AS new_salary
      FROM versions WHERE salary IS NOT NULL)
WHERE old_salary IS NOT NULL AND old_salary <> new_salary
"""

MANAGER_CHANGE_EVENTS_SQL = VERSIONS_CTE + f"""
SELECT employee_id, changed_at, old_manager_id, new_manager_id FROM (
  SELECT employee_id, extracted_at AS changed_at, lag(manager_id) OVER ({_W}) AS old_manager_id, manager_id AS new_manager_id,
         row_number() OVER ({_W}) > 1 AS has_prev FROM versions)
WHERE has_prev AND old_manager_id IS DISTINCT FROM new_manager_id
"""

STATUS_TRANSITIONS_SQL = VERSIONS_CTE + f"""
SELECT from_status, to_status, COUNT(*) AS transitions FROM (
  SELECT lag(status) OVER ({_W}) AS from_status, status AS to_status, row_number() OVER ({_W}) > 1 AS has_prev FROM versions)
WHERE has_prev AND from_status IS DISTINCT FROM to_status GROUP BY ALL
"""

LATEST_VERSION_PER_EMPLOYEE_SQL = VERSIONS_CTE + f"""
SELECT {CLEAN_COLUMNS_SQL} FROM versions
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC, src_file DESC, src_line DESC) = 1
"""

OUT_OF_ORDER_VERSIONS_SQL = """
WITH lines AS (SELECT * FROM employees_raw WHERE employee_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY src_file, src_line ORDER BY extracted_at) = 1)
SELECT a.employee_id, a.src_file, a.src_line, a.extracted_at, a.received_at,
       (epoch_us(a.received_at) - epoch_us(a.extracted_at)) / 3.6e9 AS delay_hours
FROM lines a WHERE EXISTS (SELECT 1 FROM lines b WHERE b.employee_id = a.employee_id
                           AND b.extracted_at > a.extracted_at AND b.received_at < a.received_at)
"""

DEPARTED_EMPLOYEES_SQL = f"""
SELECT employee_id, COUNT(*) AS rows, arg_max_null(department, updated_at) AS department, arg_max_null(status, updated_at) AS status
FROM employees_current c
WHERE employee_id IS NOT NULL AND employee_id NOT IN (
    SELECT {int_id_sql('employee_id')} FROM employees_raw WHERE {int_id_sql('employee_id')} IS NOT NULL)
GROUP BY employee_id
"""

REJECTS_DEDUPE_SQL = """
SELECT raw_employee_id, rejection_reason, raw_data, MIN(rejected_at) AS first_rejected_at, MAX(rejected_at) AS last_rejected_at,
       COUNT(*) AS runs FROM rejects_log GROUP BY ALL
"""

REJECT_REASON_TREND_SQL = """
SELECT day, rejection_reason, rows, distinct_records, rows / SUM(rows) OVER (PARTITION BY day) AS share FROM (
  SELECT rejected_at::DATE AS day, rejection_reason, COUNT(*) AS rows, COUNT(DISTINCT raw_data) AS distinct_records
  FROM rejects_log GROUP BY ALL)
"""

_RAW = ("employee_id", "first_name", "last_name", "email", "hire_date", "job_title", "department", "salary",
        "manager_id", "address", "city", "state", "zip_code", "birth_date", "status")

REJECTS_RAW_FIELDS_SQL = (
    "SELECT "
    + ", ".join(f"json_extract_string(raw_data, '$.{c}') AS {c}" for c in _RAW)
    + ", json_extract(raw_data, '$._email_valid')::BOOLEAN AS _email_valid"
    + ", json_extract(raw_data, '$._hire_future')::BOOLEAN AS _hire_future"
    + ", json_extract(raw_data, '$._missing_required')::BOOLEAN AS _missing_required"
    + ", json_extract_string(raw_data, '$._reject_reason') AS _reject_reason, rejected_at FROM rejects_log"
)

REJECTS_REPLAY_SQL = (
    "WITH firsts AS (SELECT raw_data, "
    "min(struct_pack(t := rejected_at, r := rejection_reason)) AS pick "
    "FROM rejects_log GROUP BY raw_data), "
    "rec AS (SELECT *, "
    + ", ".join(f"json_extract_string(raw_data, '$.{c}') AS {c}" for c in _RAW)
    + f" FROM firsts), f0 AS (SELECT *, {FLAG_SQL} FROM rec), f1 AS (SELECT *, {REASON_SQL} FROM f0) "
    "SELECT employee_id AS raw_employee_id, raw_data, pick.r AS old_reason, _reject_reason AS new_reason, _reject_reason IS NULL AS released FROM f1"
)

_NEW = over_clean(
    f"""SELECT {CLEAN_COLUMNS_SQL} FROM clean WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY _x, _f, _l) = 1"""
)

_CLEAN_NAMES = CLEAN_COLUMNS_SQL.split(", ")

EMPLOYEE_CHANGE_LOG_SQL = (
    "WITH n AS (" + _NEW + "), o AS (SELECT * FROM employees_current WHERE employee_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at, created_at) = 1), "
    "j AS (SELECT o.employee_id AS oid, n.employee_id AS nid, list_filter(["
    + ", ".join(f"'{c}'" for c in _CLEAN_NAMES)
    + "], lambda x, i: ["
    + ", ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _CLEAN_NAMES)
    + "][i]) AS d FROM o FULL OUTER JOIN n ON o.employee_id = n.employee_id) "
    "SELECT coalesce(oid, nid) AS employee_id, CASE WHEN oid IS NULL THEN 'inserted' WHEN nid IS NULL THEN 'missing' "
    "WHEN len(d) > 0 THEN 'updated' ELSE 'unchanged' END AS change, "
    "CASE WHEN oid IS NOT NULL AND nid IS NOT NULL THEN d ELSE []::VARCHAR[] END AS changed_columns FROM j"
)

_TARGET_COLS = ", ".join(f"t.{c}" for c in _CLEAN_NAMES)

# Upsert of the new rows into the existing target at 2027-01-01 02:00:00.
UPSERT_CLEAN_INTO_CURRENT_SQL = (
    "WITH n AS (" + _NEW + ") "
    "SELECT "
    + ", ".join(f"CASE WHEN n.employee_id IS NOT NULL THEN n.{c} ELSE t.{c} END AS {c}" for c in _CLEAN_NAMES)
    + ", t.created_at, CASE WHEN n.employee_id IS NOT NULL AND ("
    + " OR ".join(f"t.{c} IS DISTINCT FROM n.{c}" for c in _CLEAN_NAMES)
    + ") THEN TIMESTAMP '2027-01-01 02:00:00' ELSE t.updated_at END AS updated_at "
    "FROM employees_current t LEFT JOIN n ON t.employee_id = n.employee_id "
    "UNION ALL SELECT n.*, TIMESTAMP '2027-01-01 02:00:00', TIMESTAMP '2027-01-01 02:00:00' FROM n "
    "WHERE n.employee_id NOT IN (SELECT employee_id FROM employees_current WHERE employee_id IS NOT NULL)"
)

# The incremental batch: rows that arrived in (2026-12-01, 2027-01-01], cleaned alone and merged.
INCREMENTAL_EXTRACT_LOAD_SQL = UPSERT_CLEAN_INTO_CURRENT_SQL.replace(
    "SELECT * FROM employees_raw\n",
    "SELECT * FROM employees_raw WHERE received_at > TIMESTAMP '2026-12-01 00:00:00' AND received_at <= TIMESTAMP '2027-01-01 00:00:00'\n",
).replace("TIMESTAMP '2027-01-01 02:00:00'", "TIMESTAMP '2027-01-01 00:00:00'")

# Clean rows of quarantined records that pass the rules at 2027-01-01.
RELEASED_REJECTS_CLEANED_SQL = (
    REJECTS_REPLAY_SQL.split(" SELECT employee_id AS raw_employee_id")[0]
    + ", kept AS (SELECT * FROM f1 WHERE _reject_reason IS NULL "
    "QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY pick.t, raw_data) = 1) "
    f"SELECT {CLEAN_SELECT_SQL} FROM kept"
)
