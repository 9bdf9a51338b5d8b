"""DuckDB statements that restate the cleaning rules, used to test the Spark jobs.

``CLEAN_CTE`` defines ``kept`` (one raw row per id text), ``flagged`` (with the three
flags and the reason) and ``clean`` (the twenty typed columns, plus the extract order
of the source row) over a view named ``employees_raw``, at the reporting date
2027-01-01.
"""

from __future__ import annotations


def initcap_sql(x: str) -> str:
    """Spark's initcap: lower-case, then upper-case the first letter of each space-separated word."""
    return f"array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')"


def strict_date_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d')::DATE END)"


def int_id_sql(x: str) -> str:
    """Whole-number text with optional surrounding blanks or control characters as INTEGER."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[\\x00-\\x20]*[+-]?[0-9]+[\\x00-\\x20]*') "
        f"THEN TRY_CAST(regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS INTEGER) END)"
    )


def money_sql(x: str) -> str:
    return f"TRY_CAST(regexp_replace({x}, '[^0-9.]', '', 'g') AS DECIMAL(10,2))"


def band_sql(x: str, low: int = 50000, high: int = 80000) -> str:
    return f"(CASE WHEN {x} < {low} THEN 'Junior' WHEN {x} <= {high} THEN 'Mid' ELSE 'Senior' END)"


EMAIL_RE_SQL = "'[a-zA-Z0-9._%+\\-]+@[a-zA-Z0-9.\\-]+\\.[a-zA-Z]{2,}\\n?'"

FLAG_SQL = f"""
    regexp_full_match(email, {EMAIL_RE_SQL}) AS _email_valid,
    {strict_date_sql('hire_date')} > DATE '2027-01-01' AS _hire_future,
    (employee_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL OR hire_date IS NULL) AS _missing_required
"""

REASON_SQL = """
    CASE WHEN _missing_required THEN 'Missing required field'
         WHEN NOT _email_valid THEN 'Invalid email'
         WHEN _hire_future THEN 'Future hire_date' END AS _reject_reason
"""

CLEAN_SELECT_SQL = f"""
    {int_id_sql('employee_id')} AS employee_id,
    {initcap_sql("trim(first_name, ' ')")} AS first_name,
    {initcap_sql("trim(last_name, ' ')")} AS last_name,
    {initcap_sql("trim(first_name, ' ')")} || ' ' || {initcap_sql("trim(last_name, ' ')")} AS full_name,
    lower(trim(email, ' ')) AS email,
    coalesce(regexp_extract(lower(trim(email, ' ')), '@(.+)', 1), '') AS email_domain,
    {strict_date_sql('hire_date')} AS hire_date,
    job_title,
    department,
    {money_sql('salary')} AS salary,
    {band_sql(money_sql('salary'))} AS salary_band,
    {int_id_sql("NULLIF(manager_id, '')")} AS manager_id,
    address, city, state, zip_code,
    {strict_date_sql('birth_date')} AS birth_date,
    floor(datediff('day', {strict_date_sql('birth_date')}, DATE '2027-01-01') / 365.25)::INTEGER AS age,
    TRY_CAST(datediff('day', {strict_date_sql('hire_date')}, DATE '2027-01-01') / 365.25 AS DECIMAL(3,1)) AS tenure_years,
    {initcap_sql("trim(status, ' ')")} AS status
"""

CLEAN_COLUMNS_SQL = (
    "employee_id, first_name, last_name, full_name, email, email_domain, hire_date, job_title, department, "
    "salary, salary_band, manager_id, address, city, state, zip_code, birth_date, age, tenure_years, status"
)

CLEAN_CTE = f"""
WITH kept AS (
    SELECT * FROM employees_raw
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at, src_file, src_line) = 1
),
flagged0 AS (SELECT *, {FLAG_SQL} FROM kept),
flagged AS (SELECT *, {REASON_SQL} FROM flagged0),
clean AS (SELECT {CLEAN_SELECT_SQL}, extracted_at AS _x, src_file AS _f, src_line AS _l FROM flagged WHERE _reject_reason IS NULL)
"""

# Clean rows of the extract.
CLEAN_ROWS_SQL = CLEAN_CTE + f"SELECT {CLEAN_COLUMNS_SQL} FROM clean"

RAW_JSON_FIELDS = (
    "employee_id", "first_name", "last_name", "email", "hire_date", "job_title", "department", "salary",
    "manager_id", "address", "city", "state", "zip_code", "birth_date", "status",
    "_email_valid", "_hire_future", "_missing_required", "_reject_reason",
)

# Quarantine rows: raw id, reason and the flagged raw record as JSON without NULL keys.
REJECT_QUARANTINE_SQL = CLEAN_CTE + (
    "SELECT employee_id AS raw_employee_id, _reject_reason AS rejection_reason, "
    "json_merge_patch('{}', to_json(struct_pack("
    + ", ".join(f"{c} := {c}" for c in RAW_JSON_FIELDS)
    + ")))::VARCHAR AS raw_data FROM flagged WHERE _reject_reason IS NOT NULL"
)


def exact_mean_sql(c: str, scale: int, precision: int = 12) -> str:
    """Mean of non-NULL values rounded half up once, from an integer sum (non-negative values)."""
    unit = 10**scale
    n = f"NULLIF(COUNT({c}), 0)"
    return (
        f"CAST(((2 * CAST(SUM({c}) * {unit} AS HUGEINT) + {n}) // (2 * {n})) / {unit}.0 AS DECIMAL({precision},{scale}))"
    )


def over_clean(select: str) -> str:
    """A statement over the clean rows CTE."""
    return CLEAN_CTE + select


# Accepted versions: every distinct raw line that passes the rules, with an integer id.
VERSIONS_CTE = f"""
WITH lines AS (
    SELECT * FROM employees_raw QUALIFY row_number() OVER (PARTITION BY src_file, src_line ORDER BY extracted_at) = 1
),
vflag0 AS (SELECT *, {FLAG_SQL} FROM lines),
vflag AS (SELECT *, {REASON_SQL} FROM vflag0),
versions AS (
    SELECT {CLEAN_SELECT_SQL}, extracted_at, src_file, src_line FROM vflag
    WHERE _reject_reason IS NULL AND {int_id_sql('employee_id')} IS NOT NULL
)
"""

# Clean rows per department value.
DEPT_HEADCOUNT_SQL = CLEAN_CTE + "SELECT department, COUNT(*) AS rows FROM clean GROUP BY department"
