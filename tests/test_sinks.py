"""Writers and merges: round trips, layouts, overwrite, append and idempotent reruns."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordclean.operators import history as H
from recordclean.plans import history_jobs, jobs, load_jobs
from recordclean.schemas import CLEAN_SCHEMA
from recordclean.sources import io


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def multiset(df, blank_as_null=False):
    def norm(v):
        return None if blank_as_null and v == "" else v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_csv_round_trip(spark, odd, tmp_path):
    clean = jobs.clean_rows(spark, odd)
    io.write_csv(clean, str(tmp_path / "csv"))
    back = io.read_csv(spark, str(tmp_path / "csv"), CLEAN_SCHEMA)
    assert multiset(back, True) == multiset(clean, True)
    header = next(p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv")).read_text().split("\n")[0]
    assert header == ",".join(CLEAN_SCHEMA.fieldNames())


def test_clustered_layout_prunes_and_round_trips(spark, odd, tmp_path):
    blank = F.when(F.col("department") == "Support", "").otherwise(F.col("department"))
    clean = jobs.clean_rows(spark, odd).withColumn("department", blank)
    path = str(tmp_path / "clustered")
    io.write_clustered(clean, path)
    back = io.read_clustered(spark, path)
    assert multiset(back) == multiset(clean)
    assert clean.filter("department = ''").count() and clean.filter("department IS NULL").count()
    dept = clean.filter("department <> ''").first().department
    picked = back.filter(F.col("department") == dept)
    assert multiset(picked) == multiset(clean.filter(F.col("department") == dept))
    assert "PartitionFilters: [isnotnull(department_key" in picked._jdf.queryExecution().executedPlan().toString()
    recent = back.filter(F.col("hire_date") >= dt.date(2020, 1, 1))
    assert multiset(recent) == multiset(clean.filter(F.col("hire_date") >= dt.date(2020, 1, 1)))
    assert multiset(back.filter(F.col("department").isNull())) == multiset(clean.filter(F.col("department").isNull()))


def test_snapshot_overwrite_keeps_target_schema(spark, odd):
    out = load_jobs.clean_snapshot_overwrite(spark, odd)
    assert out.schema == spark.read.parquet(os.path.join(odd, "employees_current.parquet")).schema
    assert out.count() == jobs.clean_rows(spark, odd).count()
    assert out.filter(F.col("created_at") != dt.datetime(2027, 1, 1, 2)).count() == 0


def test_rejects_append_adds_rows_each_run(spark, odd, tmp_path):
    path = str(tmp_path / "rejects")
    rejected = jobs.reject_quarantine(spark, odd)
    io.append_rejects(rejected, path, "2027-01-01 02:00:00")
    io.append_rejects(rejected, path, "2027-01-02 02:00:00")
    assert spark.read.parquet(path).count() == 2 * rejected.count()


def test_failed_replacement_keeps_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    io.write_snapshot(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        io.write_snapshot(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id")), path)
    assert io.read_snapshot(spark, path).count() == 3
    io.write_snapshot(io.read_snapshot(spark, path).filter("id > 0"), path)
    assert sorted(r.id for r in io.read_snapshot(spark, path).collect()) == [1, 2]


def test_plain_files_are_read_until_a_version_exists(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).write.parquet(path)
    assert io.read_snapshot(spark, path).count() == 3
    io.write_snapshot(spark.range(7), path)
    assert io.read_snapshot(spark, path).count() == 7


def test_upsert_rerun_changes_nothing(spark, odd, tmp_path):
    target = str(tmp_path / "target")
    io.write_snapshot(io.read_table(spark, odd, "employees_current"), target)
    new = history_jobs.new_clean_rows(spark, odd)
    load_jobs.merge_into(spark, target, new, dt.datetime(2027, 1, 1, 2))
    once = multiset(io.read_snapshot(spark, target))
    load_jobs.merge_into(spark, target, new, dt.datetime(2027, 1, 5))
    assert multiset(io.read_snapshot(spark, target)) == once


def test_incremental_load_restart_is_idempotent(spark, odd, tmp_path):
    raw = jobs.raw_extract(spark, odd)
    target, state = str(tmp_path / "t"), str(tmp_path / "state")
    io.write_snapshot(io.read_table(spark, odd, "employees_current"), target)
    since, until = dt.datetime(2026, 12, 1), dt.datetime(2027, 1, 1)
    load_jobs.incremental_load(spark, raw, target, state, since, until)
    once = multiset(io.read_snapshot(spark, target))
    load_jobs.incremental_load(spark, raw, target, state, since, until)
    assert multiset(io.read_snapshot(spark, target)) == once


def test_change_log_classifies_ids(spark):
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA.fields)
    base = tuple([None] * 20)

    def row(i, dept):
        r = list(base)
        r[0], r[8] = i, dept
        return tuple(r)

    old = spark.createDataFrame([row(1, "A") + (dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1)),
                                 row(2, "B") + (dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1)),
                                 row(3, "C") + (dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))],
                                cols + ", created_at timestamp_ntz, updated_at timestamp_ntz")
    new = spark.createDataFrame([row(1, "A"), row(2, "X"), row(4, "D")], cols)
    got = {r.employee_id: (r.change, list(r.changed_columns)) for r in H.change_log(old, new).collect()}
    assert got == {1: ("unchanged", []), 2: ("updated", ["department"]), 3: ("missing", []), 4: ("inserted", [])}


def test_run_load_counts_and_rerun(spark, odd, tmp_path):
    from recordclean.plans.pipeline import run_load

    raw = jobs.raw_extract(spark, odd)
    clean_path, rejects_path = str(tmp_path / "clean"), str(tmp_path / "rejects")
    log_path = str(tmp_path / "log")
    report = run_load(raw, clean_path, rejects_path, log_path=log_path)
    first_log = spark.read.parquet(log_path).collect()
    counts = dict(jobs.load_stage_counts(spark, odd).collect())
    assert (report.raw, report.deduplicated, report.accepted, report.rejected) == (
        counts["raw"], counts["deduplicated"], counts["accepted"], counts["rejected"])
    assert multiset(io.read_snapshot(spark, clean_path)) == multiset(jobs.clean_rows(spark, odd))
    run_load(raw, clean_path, rejects_path, run_ts="2027-01-02 02:00:00", log_path=log_path)
    both = spark.read.parquet(log_path).orderBy("run_ts").collect()
    assert len(both) == 2 and both[0] == first_log[0] and both[1][1:] == both[0][1:]
    assert io.read_snapshot(spark, clean_path).count() == report.accepted
    assert spark.read.parquet(rejects_path).count() == 2 * report.rejected


def test_load_of_an_empty_extract_is_logged(spark, odd, tmp_path):
    from recordclean.plans.pipeline import run_load

    report = run_load(jobs.raw_extract(spark, odd).limit(0), str(tmp_path / "clean"), str(tmp_path / "rejects"), log_path=str(tmp_path / "log"))
    assert (report.raw, report.accepted, report.rejected, report.violations["primary_key"]) == (0, 0, 0, 0)
    assert spark.read.parquet(str(tmp_path / "log")).first().raw_rows == 0
    assert io.read_snapshot(spark, str(tmp_path / "clean")).count() == 0


def test_default_status_only_where_the_column_is_absent(spark):
    from recordclean.operators.constraints import apply_defaults

    rows = spark.createDataFrame([(1, None), (2, "Inactive")], "employee_id int, status string")
    assert [r.status for r in apply_defaults(rows.drop("status")).collect()] == ["Active", "Active"]
    assert [r.status for r in apply_defaults(rows).collect()] == [None, "Inactive"]
