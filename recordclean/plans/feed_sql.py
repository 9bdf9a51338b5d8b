"""DuckDB restatements of the feed checks that need no CSV parsing, used to test them."""

from __future__ import annotations

FEED_REDELIVERY_CHECK_SQL = """
SELECT file_name, arg_min(file_id, struct_pack(r := received_at, f := file_id)) AS first_file_id, COUNT(*) AS copies,
  list_filter(list_sort(list(file_id)), lambda x: x <> arg_min(file_id, struct_pack(r := received_at, f := file_id))) AS later_ids
FROM feed_files GROUP BY file_name, body HAVING COUNT(*) >= 2
"""

_EXPECTED = (
    "['employee_id', 'first_name', 'last_name', 'email', 'hire_date', 'job_title', 'department', 'salary', "
    "'manager_id', 'address', 'city', 'state', 'zip_code', 'birth_date', 'status']"
)

FEED_HEADER_VALIDATION_SQL = f"""
WITH h AS (
  SELECT file_id, file_name,
    string_split(regexp_replace(split_part(ltrim(body, chr(65279)), chr(10), 1), '\\r$', ''), ',') AS names
  FROM feed_files)
SELECT file_id, file_name, names = {_EXPECTED} AS header_ok,
  CASE WHEN names = {_EXPECTED} THEN NULL
       WHEN list_transform(names, lambda x: lower(x)) = {_EXPECTED} THEN 'case'
       WHEN len(names) > 15 AND names[1:15] = {_EXPECTED} THEN 'extra columns'
       ELSE 'other' END AS problem
FROM h
"""
