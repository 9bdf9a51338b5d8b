"""The cleaning job on worked examples, sample files and invariants."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from recordclean.operators import reports
from recordclean.operators.roster import repair_profile
from recordclean.plans.pipeline import clean_employees, stage_counts
from recordclean.schemas import CLEAN_COLUMNS, RAW_SCHEMA, ROSTER_COLUMNS

# Made-up raw rows: a doubled id, an upper-case domain, a bad email with a future date,
# a missing email, and two NULL ids that count as one.
RAW = [
    ("1001", "john", "DOE", "john.doe@company.com", "2020-01-15", "Engineer", "IT", "$75,000", "1005", "1 Main St", "Austin", "TX", "78701", "1990-05-15", "Active"),
    ("1001", "jane", "ROE", "jane.roe@company.com", "2020-01-15", "Engineer", "IT", "$1", "1005", "1 Main St", "Austin", "TX", "78701", "1990-05-15", "Active"),
    ("1002", "Mary", "smith", "mary@COMPANY.COM", "2019-03-20", "Analyst", "Finance", "65000", "", "2 Oak St", "Dallas", "TX", "75201", "1988-08-22", "active"),
    ("1003", "Bob", "Lee", "bob@company", "2028-01-01", "Clerk", "HR", "40000", "1005", None, "Austin", "TX", None, "1995-01-01", "Inactive"),
    ("1004", "Ann", "Ray", None, "2018-06-01", "Clerk", "HR", "40000", None, None, "Austin", "TX", "78701", "1995-01-01", "ACTIVE"),
    (None, "Nul", "One", "n1@company.com", "2018-06-01", "Clerk", "HR", "1", None, None, None, None, None, None, None),
    (None, "Nul", "Two", "n2@company.com", "2018-06-01", "Clerk", "HR", "1", None, None, None, None, None, None, None),
]


def raw_frame(spark):
    df = spark.createDataFrame(RAW, RAW_SCHEMA)
    return df.withColumn("line", F.monotonically_increasing_id())


def test_worked_example(spark):
    result = clean_employees(raw_frame(spark), dt.date(2025, 3, 24), order_by=("line",))
    clean = {r.employee_id: r for r in result.clean.collect()}
    assert set(clean) == {1001, 1002}
    john = clean[1001]
    assert (john.full_name, john.salary, john.salary_band, john.age, john.tenure_years) == ("John Doe", Decimal("75000.00"), "Mid", 34, Decimal("5.2"))
    mary = clean[1002]
    assert (mary.email, mary.email_domain, mary.status, mary.age, mary.tenure_years, mary.manager_id) == (
        "mary@company.com", "company.com", "Active", 36, Decimal("6.0"), None)
    rejected = {r.raw_employee_id: r for r in result.rejected.collect()}
    assert rejected["1003"].rejection_reason == "Invalid email"
    assert rejected["1004"].rejection_reason == "Missing required field"
    assert rejected[None].rejection_reason == "Missing required field" and len(rejected) == 3
    record = json.loads(rejected["1004"].raw_data)
    assert "email" not in record and "_email_valid" not in record and record["_missing_required"] is True
    assert list(record)[:3] == ["employee_id", "first_name", "last_name"]


def test_conservation_and_stage_counts(spark):
    raw = raw_frame(spark)
    result = clean_employees(raw, dt.date(2025, 3, 24), order_by=("line",))
    counts = dict(stage_counts(raw, result.flagged).collect())
    assert counts["raw"] == 7 and counts["deduplicated"] == 5
    assert counts["deduplicated"] == counts["accepted"] + counts["rejected"]
    assert counts["rejected"] == sum(v for k, v in counts.items() if k.startswith("rejected: "))
    assert result.clean.columns == list(CLEAN_COLUMNS)


def test_result_does_not_depend_on_partitioning(spark):
    raw = raw_frame(spark)
    a = clean_employees(raw, "2025-03-24", order_by=("line",)).clean.collect()
    b = clean_employees(raw.repartition(5), "2025-03-24", order_by=("line",)).clean.collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_exact_mean_has_no_intermediate_rounding(spark):
    rows = [("A", Decimal("0.01"))] * 10000 + [("A", Decimal("0.00"))] * 10001
    df = spark.createDataFrame(rows, "department string, salary decimal(10,2)")
    assert reports.dept_avg_salary(df).first().avg_salary == Decimal("0.00")


def test_repair_profile_on_sample_rows(spark):
    # Made-up roster rows in the second system's nine-column layout.
    rows = [
        ("E001", "John", "Doe", "john@x.com", "IT", "75000", "2021-06-15", "M1", "active"),
        ("E002", "Jane", "Roe", None, "IT", "55000", "2020-03-10", "M1", "active"),
        ("E003", "Bob", "Lee", "bob@x.com", "HR", "62000", "2019-11-20", "M1", "inactive"),
        ("E006", "Amy", "Kay", "amy@x.com", "HR", "NULL", "2020-07-14", "M1", "active"),
        ("E007", "Tom", "Fox", "tom@x.com", "HR", "90000", "2018-04-25", "M1", "active"),
        ("E008", "Sue", "Ng", "sue@x.com", "HR", "80000", "2030-01-01", "M1", " Active "),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ROSTER_COLUMNS))
    out = {r.employee_id: r for r in repair_profile(df, "2026-03-24", "2026-03-24 10:00:00").collect()}
    assert set(out) == {"E001", "E002", "E006", "E007", "E008"}
    assert out["E002"].email == "unknown@company.com" and out["E002"].salary_band == "Junior"
    assert out["E006"].salary == 50000 and out["E007"].salary_band == "Senior" and out["E007"].experience_years == 7
    assert out["E001"].salary_band == "Mid" and out["E001"].is_valid and not out["E008"].is_valid
    assert out["E001"].processed_at == dt.datetime(2026, 3, 24, 10, 0)


def test_dedupe_compares_raw_id_text(spark):
    # Made-up rows: ids '007' and '7' are different texts; two NULL ids count as one.
    base = ("n", "l", "a@b.co", "2020-01-01", "t", "d", "1", None, None, None, None, None, None, "Active")
    rows = [("007",) + base, ("7",) + base, (None,) + base, (None,) + base]
    df = spark.createDataFrame(rows, RAW_SCHEMA).withColumn("line", F.monotonically_increasing_id())
    result = clean_employees(df, "2027-01-01", order_by=("line",))
    assert result.deduplicated.count() == 3
    assert sorted(r.employee_id for r in result.clean.collect()) == [7, 7]


def test_order_report_puts_nulls_like_a_database(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    assert [r.v for r in reports.order_report(df, "v").collect()] == [1, 3, None]
    assert [r.v for r in reports.order_report(df, "v", descending=True).collect()] == [None, 3, 1]
