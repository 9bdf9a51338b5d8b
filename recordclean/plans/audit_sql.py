"""DuckDB restatements of the accounting jobs, used to test them."""

from __future__ import annotations

from recordclean.plans.clean_sql import CLEAN_SELECT_SQL, FLAG_SQL, REASON_SQL, money_sql, over_clean
from recordclean.schemas import RAW_COLUMNS

LATE_FILE_RESTATEMENT_SQL = f"""
WITH cutoffs AS (SELECT unnest(generate_series(TIMESTAMP '2026-08-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)) AS cutoff),
runs AS (
  SELECT cutoff, true AS reported, r.* FROM cutoffs, employees_raw r WHERE received_at < cutoff
  UNION ALL SELECT cutoff, false, r.* FROM cutoffs, employees_raw r WHERE extracted_at < cutoff
),
kept AS (SELECT * FROM runs
  QUALIFY row_number() OVER (PARTITION BY cutoff, reported, employee_id ORDER BY extracted_at, src_file, src_line) = 1),
flagged0 AS (SELECT *, {FLAG_SQL.replace("DATE '2027-01-01'", "cutoff::DATE")} FROM kept),
flagged AS (SELECT *, {REASON_SQL}, {money_sql('salary')} AS amount FROM flagged0)
SELECT cutoff::DATE AS cutoff, department, COUNT(*) FILTER (reported) AS reported_headcount, COUNT(*) FILTER (NOT reported) AS restated_headcount,
  COUNT(*) FILTER (NOT reported) - COUNT(*) FILTER (reported) AS headcount_change,
  coalesce(SUM(amount) FILTER (reported), 0)::DECIMAL(20,2) AS reported_payroll,
  coalesce(SUM(amount) FILTER (NOT reported), 0)::DECIMAL(20,2) AS restated_payroll
FROM flagged WHERE _reject_reason IS NULL GROUP BY ALL
"""

ANONYMOUS_STAFF_EXTRACT_SQL = over_clean(
    """SELECT department, age_band, CASE WHEN n4 >= 5 OR n3 >= 5 THEN state END AS state, CASE WHEN n4 >= 5 THEN city END AS city, salary_band, status
    FROM (SELECT *, COUNT(*) OVER (PARTITION BY n4 >= 5, n3 >= 5, department, age_band) AS n2
      FROM (SELECT *, COUNT(*) OVER (PARTITION BY n4 >= 5, department, age_band, state) AS n3
        FROM (SELECT *, floor(age / 10)::INTEGER * 10 AS age_band,
          COUNT(*) OVER (PARTITION BY department, floor(age / 10), state, city) AS n4 FROM clean)))
    WHERE n4 >= 5 OR n3 >= 5 OR n2 >= 5"""
)

_PLAIN = "regexp_replace(regexp_replace(regexp_replace(value, '[A-Za-z]', 'a', 'g'), '[0-9]', '9', 'g'), '[^\\x00-\\x7F]', 'u', 'g')"

RAW_FORMAT_DRIFT_SQL = f"""
WITH cells AS ({" UNION ALL ".join(f"SELECT date_trunc('month', extracted_at)::DATE AS month, '{c}' AS column_name, {c} AS value FROM employees_raw" for c in RAW_COLUMNS)}),
chars AS (SELECT month, column_name, value IS NULL AS missing, string_split({_PLAIN}, '') AS c, COUNT(*) AS n FROM cells GROUP BY ALL),
shapes AS (SELECT month, column_name, missing, array_to_string(list_filter(c, lambda x, i: i = 1 OR x <> c[i - 1]), '') AS shape, SUM(n) AS n
  FROM chars GROUP BY ALL),
shares AS (SELECT *, n / SUM(n) OVER (PARTITION BY month, column_name) AS share,
  month = MIN(month) OVER (PARTITION BY column_name, missing, shape) AS is_new FROM shapes),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM shapes)),
moves AS (SELECT m.month, column_name, missing, shape, share FROM months m JOIN shares s ON s.month = m.month WHERE before IS NOT NULL
  UNION ALL SELECT m.month, column_name, missing, shape, -share FROM months m JOIN shares s ON s.month = m.before),
distances AS (SELECT month, column_name, SUM(abs(d)) / 2 AS distance
  FROM (SELECT month, column_name, SUM(share) AS d FROM moves GROUP BY month, column_name, missing, shape) GROUP BY ALL)
SELECT month, column_name, COUNT(*) AS shapes, COUNT(*) FILTER (is_new) AS new_shapes,
  coalesce(SUM(n) FILTER (is_new), 0)::BIGINT AS new_rows, any_value(distance) AS distance
FROM shares LEFT JOIN distances USING (month, column_name) GROUP BY month, column_name
"""

_COMPARED = RAW_COLUMNS[1:]

RAW_ROW_FATE_SQL = over_clean(
    f"""SELECT r.src_file, r.src_line, r.employee_id, r.copies,
      CASE WHEN same THEN coalesce(_reject_reason, 'accepted') ELSE 'Duplicate id' END AS outcome,
      CASE WHEN NOT same THEN k.src_file END AS kept_file, CASE WHEN NOT same THEN k.src_line END AS kept_line,
      CASE WHEN NOT same THEN list_filter([{", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM k.{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) END AS lost_columns
    FROM (SELECT src_file, src_line, employee_id, {", ".join(_COMPARED)}, COUNT(*) AS copies FROM employees_raw GROUP BY ALL) r
    JOIN (SELECT * FROM flagged) k ON r.employee_id IS NOT DISTINCT FROM k.employee_id
    CROSS JOIN LATERAL (SELECT r.src_file = k.src_file AND r.src_line = k.src_line AS same)"""
)

ARRIVING_BATCH_KEY_CHECK_SQL = f"""
WITH kept AS (SELECT *, date_trunc('month', received_at)::DATE AS batch FROM employees_raw
  QUALIFY row_number() OVER (PARTITION BY date_trunc('month', received_at), employee_id ORDER BY extracted_at, src_file, src_line) = 1),
flagged0 AS (SELECT *, {FLAG_SQL} FROM kept),
flagged AS (SELECT *, {REASON_SQL} FROM flagged0),
clean AS (SELECT batch, src_file, src_line, {CLEAN_SELECT_SQL} FROM flagged WHERE _reject_reason IS NULL),
judged AS (SELECT batch, src_file, src_line, employee_id, email,
  employee_id IS NOT NULL AND (employee_id IN (SELECT employee_id FROM employees_current WHERE employee_id IS NOT NULL)
    OR batch > MIN(batch) OVER (PARTITION BY employee_id)) AS id_taken,
  email IN (SELECT email FROM employees_current) OR batch > MIN(batch) OVER (PARTITION BY email) AS email_taken FROM clean)
SELECT * FROM judged WHERE id_taken OR email_taken
"""
