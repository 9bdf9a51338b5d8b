"""Reading raw CSV extracts: NULLs, blanks, quoted line breaks and file order."""

from __future__ import annotations

import pytest

from recordclean.plans.pipeline import clean_employees, load_csv_extracts
from recordclean.sources.io import read_raw_csv, read_snapshot

HEADER = (
    "employee_id,first_name,last_name,email,hire_date,job_title,department,salary,manager_id,"
    "address,city,state,zip_code,birth_date,status\n"
)


def test_reader_settings(spark, tmp_path):
    # Made-up extract: empty, quoted-empty, one-blank and text NULL fields; a quoted
    # address with a line break and a doubled quote; a short row.
    body = (
        HEADER
        + '1,,"", ,NULL,t,d,1,2,"12 ""A"" St\nApt 4",c,s,z,b,Active\n'
        + "2,Bo,Lee\n"
    )
    (tmp_path / "x.csv").write_text(body)
    rows = read_raw_csv(spark, str(tmp_path / "x.csv")).orderBy("employee_id").collect()
    assert len(rows) == 2
    first = rows[0]
    assert (first.first_name, first.last_name, first.email, first.hire_date) == (None, None, " ", "NULL")
    assert first.address == '12 "A" St\nApt 4'
    assert rows[1].email is None and rows[1].status is None


def test_first_row_in_file_order(spark, tmp_path):
    lines = [f"7,Name{i},Last,n{i}@example.com,2020-01-0{i},t,d,1,,a,c,s,z,b,Active" for i in range(1, 6)]
    (tmp_path / "y.csv").write_text(HEADER + "\n".join(lines) + "\n")
    raw = read_raw_csv(spark, str(tmp_path / "y.csv"), keep_file_order=True)
    clean = clean_employees(raw, "2027-01-01", order_by=("src_file", "file_order")).clean.collect()
    assert [r.first_name for r in clean] == ["Name1"]


@pytest.mark.parametrize("per_file, task_bytes", [(1000, "128m"), (7, "128m"), (7, "1k"), (1, "4k")])
def test_load_does_not_depend_on_files_or_tasks(spark, tmp_path, per_file, task_bytes):
    # Made-up extract: every id occurs several times, some records span lines, file names hold
    # characters that are encoded in paths.
    lines = [f'{i * 7 % 20},Name{i},Last,n{i}@example.com,2020-01-01,t,d,{i},,"{i} ""B"" St\nApt, {i}",c,s,z,b,Active' for i in range(100)]
    for part, start in enumerate(range(0, 100, per_file)):
        folder = tmp_path / "in" / ("a b" if start < 50 else "a+é")
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{part:03d}.csv").write_text(HEADER + "\n".join(lines[start : start + per_file]) + "\n")
    settings = {"spark.sql.files.maxPartitionBytes": task_bytes, "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        report = load_csv_extracts(spark, str(tmp_path / "in"), str(tmp_path / "clean"), str(tmp_path / "rejects"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert (report.raw, report.accepted) == (100, 20)
    clean = read_snapshot(spark, str(tmp_path / "clean")).collect()
    assert sorted((int(r.first_name[4:]), r.address) for r in clean) == [(i, f'{i} "B" St\nApt, {i}') for i in range(20)]
