"""DuckDB restatements of the data-quality jobs, used to test them."""

from __future__ import annotations

from recordclean.plans.clean_sql import initcap_sql, money_sql, band_sql, over_clean, strict_date_sql, EMAIL_RE_SQL

PRIMARY_KEY_VIOLATIONS_SQL = over_clean(
    "SELECT employee_id, COUNT(*) AS rows FROM clean GROUP BY employee_id HAVING employee_id IS NULL OR COUNT(*) > 1"
)

DUPLICATE_CLEAN_EMAILS_SQL = over_clean(
    """SELECT email, COUNT(*) AS rows, list_sort(list_distinct(list(employee_id) FILTER (employee_id IS NOT NULL))) AS ids
    FROM clean WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1"""
)

NOT_NULL_VIOLATIONS_SQL = over_clean(
    """SELECT employee_id, column_name FROM (
      SELECT employee_id, unnest(list_filter(['first_name', 'last_name', 'full_name', 'email', 'hire_date'],
        lambda x, i: [first_name IS NULL, last_name IS NULL, full_name IS NULL, email IS NULL, hire_date IS NULL][i])) AS column_name
      FROM clean)"""
)

_LIMITS = {
    "first_name": 50, "last_name": 50, "full_name": 100, "email": 100, "email_domain": 50, "job_title": 100,
    "department": 50, "salary_band": 20, "city": 50, "state": 2, "zip_code": 10, "status": 20,
}

MAX_LENGTH_VIOLATIONS_SQL = over_clean(
    " UNION ALL ".join(
        f"SELECT employee_id, '{c}' AS column_name, {c} AS value, length({c})::INTEGER AS length FROM clean WHERE length({c}) > {n}"
        for c, n in _LIMITS.items()
    )
)

AUDITED_CLEAN_ROWS_SQL = over_clean(
    "SELECT * EXCLUDE (_x, _f, _l), TIMESTAMP '2027-01-01 02:00:00' AS created_at, TIMESTAMP '2027-01-01 02:00:00' AS updated_at FROM clean"
)

ID_REUSE_CONFLICTS_SQL = """
SELECT employee_id, COUNT(*) AS rows,
  COUNT(DISTINCT struct_pack(f := lower(trim(first_name, ' ')), l := lower(trim(last_name, ' ')), b := birth_date)) AS persons,
  COUNT(DISTINCT src_file) AS files
FROM employees_raw WHERE employee_id IS NOT NULL GROUP BY employee_id
HAVING COUNT(DISTINCT struct_pack(f := lower(trim(first_name, ' ')), l := lower(trim(last_name, ' ')), b := birth_date)) >= 2
"""

DEDUPE_RAW_BY_ID_SQL = over_clean("SELECT * EXCLUDE (_email_valid, _hire_future, _missing_required, _reject_reason) FROM flagged")

EMAIL_VALIDITY_FLAGS_SQL = f"SELECT src_file, src_line, email, regexp_full_match(email, {EMAIL_RE_SQL}) AS email_valid FROM employees_raw"

REJECT_REASON_FLAGS_SQL = over_clean(
    """SELECT src_file, src_line, employee_id, _missing_required AS missing_required, _email_valid AS email_valid,
    _hire_future AS hire_future, _reject_reason AS reason FROM flagged"""
)

SALARY_PARSE_AUDIT_SQL = f"""
SELECT salary AS salary_text, COUNT(*) AS rows, {money_sql('salary')} AS amount, {band_sql(money_sql('salary'))} AS band
FROM employees_raw GROUP BY salary
"""

STATUS_NORMALISATION_MAP_SQL = f"""
SELECT status AS raw_status, {initcap_sql("trim(status, ' ')")} AS normalised, COUNT(*) AS rows FROM employees_raw GROUP BY status
"""

UNPARSABLE_DATE_AUDIT_SQL = f"""
SELECT column_name, value, COUNT(*) AS rows FROM (
  SELECT 'hire_date' AS column_name, hire_date AS value FROM employees_raw
  UNION ALL SELECT 'birth_date', birth_date FROM employees_raw)
WHERE value IS NOT NULL AND {strict_date_sql('value')} IS NULL GROUP BY ALL
"""

_RAW = ("employee_id", "first_name", "last_name", "email", "hire_date", "job_title", "department", "salary",
        "manager_id", "address", "city", "state", "zip_code", "birth_date", "status")

RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls,
    COUNT(*) FILTER (trim({c}, ' ') = '') AS blanks, COUNT(DISTINCT {c}) AS distinct_values,
    MIN(length({c}))::INTEGER AS min_length, MAX(length({c}))::INTEGER AS max_length,
    COUNT(*) FILTER (regexp_matches({c}, '[^\\x00-\\x7F]')) AS non_ascii FROM employees_raw"""
    for c in _RAW
)

DEPARTMENT_NAME_VARIANTS_SQL = """
SELECT canonical, list_sort(list(variant)) AS variants, SUM(n)::BIGINT AS rows, arg_min(variant, struct_pack(a := -n, b := variant)) AS top_variant
FROM (SELECT lower(trim(department, ' ')) AS canonical, department AS variant, COUNT(*) AS n
      FROM employees_raw WHERE department IS NOT NULL GROUP BY ALL)
GROUP BY canonical
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT src_file, src_line, employee_id, COUNT(*) AS copies FROM employees_raw
GROUP BY src_file, src_line, employee_id, first_name, last_name, email, hire_date, job_title, department, salary, manager_id, address, city, state,
  zip_code, birth_date, status, extracted_at, received_at
HAVING COUNT(*) > 1
"""

FILE_QUALITY_SCORECARD_SQL = over_clean(
    """SELECT r.src_file, r.rows, r.rows - r.lines AS repeated, coalesce(s.survivors, 0) AS survivors,
      coalesce(s.missing, 0) AS missing, coalesce(s.invalid_email, 0) AS invalid_email, coalesce(s.future, 0) AS future,
      coalesce(s.accepted, 0) AS accepted
    FROM (SELECT src_file, COUNT(*) AS rows, COUNT(DISTINCT src_line) AS lines FROM employees_raw GROUP BY src_file) r
    LEFT JOIN (SELECT src_file, COUNT(*) AS survivors,
        COUNT(*) FILTER (_reject_reason = 'Missing required field') AS missing,
        COUNT(*) FILTER (_reject_reason = 'Invalid email') AS invalid_email,
        COUNT(*) FILTER (_reject_reason = 'Future hire_date') AS future,
        COUNT(*) FILTER (_reject_reason IS NULL) AS accepted FROM flagged GROUP BY src_file) s
    ON r.src_file = s.src_file"""
)

CONSTRAINT_VIOLATION_SUMMARY_SQL = over_clean(
    """SELECT 'primary_key' AS "check", (SELECT COUNT(*) FROM (SELECT employee_id FROM clean GROUP BY employee_id
        HAVING employee_id IS NULL OR COUNT(*) > 1)) AS violations
    UNION ALL SELECT 'unique', (SELECT COUNT(*) FROM (SELECT email FROM clean WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null', (SELECT COUNT(*) FILTER (first_name IS NULL) + COUNT(*) FILTER (last_name IS NULL)
        + COUNT(*) FILTER (full_name IS NULL) + COUNT(*) FILTER (email IS NULL) + COUNT(*) FILTER (hire_date IS NULL) FROM clean)
    UNION ALL SELECT 'max_length', (SELECT """
    + " + ".join(f"COUNT(*) FILTER (length({c}) > {n})" for c, n in _LIMITS.items())
    + " FROM clean)"
)

# The run log after one load.
LOAD_OBSERVED_COUNTS_SQL = over_clean(
    """SELECT TIMESTAMP '2027-01-01 02:00:00' AS run_ts, DATE '2027-01-01' AS as_of,
      (SELECT COUNT(*) FROM employees_raw) AS raw_rows, COUNT(*) AS deduplicated,
      COUNT(*) FILTER (_reject_reason IS NULL) AS accepted, COUNT(_reject_reason) AS rejected,
      COUNT(*) FILTER (_reject_reason = 'Missing required field') AS missing_required,
      COUNT(*) FILTER (_reject_reason = 'Invalid email') AS invalid_email,
      COUNT(*) FILTER (_reject_reason = 'Future hire_date') AS future_hire_date,
      (SELECT COUNT(*) FROM (SELECT 1 FROM clean GROUP BY employee_id HAVING employee_id IS NULL OR COUNT(*) > 1)) AS key_violations,
      (SELECT COUNT(*) FROM (SELECT 1 FROM clean WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)) AS email_violations,
      (SELECT COUNT(*) FILTER (first_name IS NULL) + COUNT(*) FILTER (last_name IS NULL) + COUNT(*) FILTER (full_name IS NULL)
        + COUNT(*) FILTER (email IS NULL) + COUNT(*) FILTER (hire_date IS NULL) FROM clean) AS null_violations,
      (SELECT """
    + " + ".join(f"COUNT(*) FILTER (length({c}) > {n})" for c, n in _LIMITS.items())
    + " FROM clean) AS length_violations FROM flagged"
)

QUARANTINE_BY_SOURCE_FILE_SQL = over_clean(
    """SELECT r.src_file, r.rejection_reason, r.rows, r.rows / s.n AS share FROM
      (SELECT src_file, _reject_reason AS rejection_reason, COUNT(*) AS rows FROM flagged
       WHERE _reject_reason IS NOT NULL GROUP BY ALL) r
      JOIN (SELECT src_file, COUNT(*) AS n FROM flagged GROUP BY src_file) s ON r.src_file = s.src_file"""
)
