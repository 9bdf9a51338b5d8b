"""DuckDB restatements of the clean-table reports, used to test the Spark reports."""

from __future__ import annotations

from recordclean.plans.clean_sql import CLEAN_COLUMNS_SQL, exact_mean_sql, over_clean

DEPT_SUMMARY_SQL = over_clean(
    f"""SELECT department, COUNT(*) AS headcount, {exact_mean_sql('salary', 2)} AS avg_salary,
    MIN(salary) AS min_salary, MAX(salary) AS max_salary, {exact_mean_sql('tenure_years', 1, 4)} AS avg_tenure_years
    FROM clean GROUP BY department"""
)

SALARY_BAND_SUMMARY_SQL = over_clean(
    f"SELECT salary_band, COUNT(*) AS headcount, {exact_mean_sql('salary', 2)} AS avg_salary FROM clean GROUP BY salary_band"
)

CLEAN_HEADCOUNT_SQL = over_clean("SELECT COUNT(*) AS rows FROM clean")

BAND_HEADCOUNT_SQL = over_clean("SELECT salary_band, COUNT(*) AS rows FROM clean GROUP BY salary_band")

DEPT_AVG_SALARY_SQL = over_clean(f"SELECT department, {exact_mean_sql('salary', 2)} AS avg_salary FROM clean GROUP BY department")

LOAD_STAGE_COUNTS_SQL = over_clean(
    """SELECT 'raw' AS stage, (SELECT COUNT(*) FROM employees_raw) AS rows
    UNION ALL SELECT 'deduplicated', COUNT(*) FROM flagged
    UNION ALL SELECT 'accepted', COUNT(*) FROM flagged WHERE _reject_reason IS NULL
    UNION ALL SELECT 'rejected', COUNT(*) FROM flagged WHERE _reject_reason IS NOT NULL
    UNION ALL SELECT 'rejected: ' || _reject_reason, COUNT(*) FROM flagged WHERE _reject_reason IS NOT NULL GROUP BY _reject_reason"""
)

PREVIEW_CLEAN_ROWS_SQL = over_clean(
    f"SELECT {CLEAN_COLUMNS_SQL} FROM clean ORDER BY employee_id NULLS LAST, email NULLS LAST, full_name LIMIT 5"
)

HEADCOUNT_BY_DEPT_STATUS_SQL = over_clean(
    """SELECT department, status, GROUPING(department) = 1 AS is_total_dept, GROUPING(status) = 1 AS is_total_status,
    COUNT(*) AS rows FROM clean GROUP BY ROLLUP (department, status)"""
)

HIRES_BY_MONTH_SQL = over_clean(
    """SELECT department, month, hires, SUM(hires) OVER (PARTITION BY department ORDER BY month)::BIGINT AS cumulative_hires
    FROM (SELECT department, date_trunc('month', hire_date)::DATE AS month, COUNT(*) AS hires
          FROM clean WHERE hire_date IS NOT NULL GROUP BY ALL)"""
)

TENURE_DISTRIBUTION_SQL = over_clean(
    """SELECT years, rows, rows / SUM(rows) OVER () AS share
    FROM (SELECT floor(tenure_years)::INTEGER AS years, COUNT(*) AS rows FROM clean GROUP BY 1)"""
)

AGE_BAND_DISTRIBUTION_SQL = over_clean(
    f"SELECT (floor(age / 10) * 10)::INTEGER AS age_band, COUNT(*) AS rows, {exact_mean_sql('salary', 2)} AS avg_salary FROM clean GROUP BY 1"
)

ATTRITION_BY_DEPARTMENT_SQL = over_clean(
    """SELECT department, COUNT(*) AS rows, COUNT(*) FILTER (status = 'Terminated') AS terminated,
    COUNT(*) FILTER (status = 'Inactive') AS inactive,
    (COUNT(*) FILTER (status = 'Terminated') + COUNT(*) FILTER (status = 'Inactive')) / COUNT(*) AS attrition_rate
    FROM clean GROUP BY department"""
)

PAY_BAND_MIX_BY_DEPARTMENT_SQL = over_clean(
    """SELECT department, COUNT(*) FILTER (salary_band = 'Junior') AS junior, COUNT(*) FILTER (salary_band = 'Mid') AS mid,
    COUNT(*) FILTER (salary_band = 'Senior') AS senior, COUNT(*) AS total FROM clean GROUP BY department"""
)

EMAIL_DOMAIN_HEADCOUNT_SQL = over_clean(
    "SELECT email_domain, COUNT(*) AS rows, COUNT(DISTINCT email) AS distinct_emails FROM clean GROUP BY email_domain"
)

TOP_EMAIL_DOMAINS_SQL = over_clean(
    """SELECT row_number() OVER (ORDER BY rows DESC, email_domain)::INTEGER AS rank, email_domain, rows
    FROM (SELECT email_domain, COUNT(*) AS rows FROM clean GROUP BY email_domain) ORDER BY rank LIMIT 10"""
)

SALARY_OUTLIERS_BY_DEPARTMENT_SQL = over_clean(
    """SELECT employee_id, department, salary, (salary::DOUBLE - m) / s AS z FROM (
        SELECT employee_id, department, salary,
        AVG(salary::DOUBLE) OVER (PARTITION BY department) AS m, STDDEV_POP(salary::DOUBLE) OVER (PARTITION BY department) AS s
        FROM clean WHERE salary IS NOT NULL)
    WHERE s > 0 AND abs(salary::DOUBLE - m) > 3 * s"""
)

SALARY_PERCENTILES_BY_DEPARTMENT_SQL = over_clean(
    """SELECT department, COUNT(salary) AS n, quantile_cont(salary::DOUBLE, 0.5) AS median, quantile_cont(salary::DOUBLE, 0.9) AS p90
    FROM clean WHERE salary IS NOT NULL GROUP BY department"""
)

REJECT_RATE_BY_DEPARTMENT_SQL = over_clean(
    """SELECT department, COUNT(*) AS kept,
    COUNT(*) FILTER (_reject_reason = 'Missing required field') AS missing,
    COUNT(*) FILTER (_reject_reason = 'Invalid email') AS invalid_email,
    COUNT(*) FILTER (_reject_reason = 'Future hire_date') AS future,
    COUNT(_reject_reason) / COUNT(*) AS reject_rate
    FROM flagged GROUP BY department"""
)

PREVIEW_REJECTS_SQL = over_clean(
    """SELECT raw_employee_id, rejection_reason, raw_data FROM (
    SELECT employee_id AS raw_employee_id, _reject_reason AS rejection_reason,
    json_merge_patch('{}', to_json(struct_pack(employee_id := employee_id, first_name := first_name, last_name := last_name,
      email := email, hire_date := hire_date, job_title := job_title, department := department, salary := salary,
      manager_id := manager_id, address := address, city := city, state := state, zip_code := zip_code,
      birth_date := birth_date, status := status, _email_valid := _email_valid, _hire_future := _hire_future,
      _missing_required := _missing_required, _reject_reason := _reject_reason)))::VARCHAR AS raw_data
    FROM flagged WHERE _reject_reason IS NOT NULL)
    ORDER BY raw_employee_id NULLS FIRST, raw_data LIMIT 5"""
)

_STRING_COLUMNS = (
    "first_name", "last_name", "full_name", "email", "email_domain", "job_title", "department", "salary_band",
    "address", "city", "state", "zip_code", "status",
)

# The clean rows as read back from CSV: empty strings come back as NULL.
CLEAN_CSV_EXPORT_SQL = over_clean(
    "SELECT "
    + ", ".join(f"NULLIF({c}, '') AS {c}" if c in _STRING_COLUMNS else c for c in CLEAN_COLUMNS_SQL.split(", "))
    + " FROM clean"
)

# The clean target after a snapshot replace at 2027-01-01 02:00:00.
CLEAN_SNAPSHOT_OVERWRITE_SQL = over_clean(
    f"SELECT {CLEAN_COLUMNS_SQL}, TIMESTAMP '2027-01-01 02:00:00' AS created_at, TIMESTAMP '2027-01-01 02:00:00' AS updated_at FROM clean"
)

# The rejects table after this run's quarantine rows were appended at 2027-01-01 02:00:00.
REJECTS_APPEND_SQL = (
    "SELECT raw_employee_id, rejection_reason, raw_data, rejected_at FROM rejects_log UNION ALL "
    "SELECT *, TIMESTAMP '2027-01-01 02:00:00' FROM (" + PREVIEW_REJECTS_SQL.split("ORDER BY raw_employee_id")[0] + ")"
)

REPORTING_VIEWS_SQL = over_clean(
    """SELECT 'employees_clean' AS view_name, COUNT(*) AS rows FROM clean
    UNION ALL SELECT 'employees_rejected', COUNT(*) FROM flagged WHERE _reject_reason IS NOT NULL
    UNION ALL SELECT 'dept_summary', COUNT(DISTINCT coalesce(department, chr(0))) FROM clean
    UNION ALL SELECT 'salary_band_summary', COUNT(DISTINCT salary_band) FROM clean"""
)
