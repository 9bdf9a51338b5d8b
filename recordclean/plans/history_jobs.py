"""Jobs over employee versions, the existing target and the quarantine table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recordclean.operators import history as H
from recordclean.operators import rejects as Q
from recordclean.plans.jobs import DEFAULT_RUN_TS, raw_extract
from recordclean.plans.pipeline import DEFAULT_AS_OF, accepted_versions, clean_employees
from recordclean.schemas import EXTRACT_ORDER
from recordclean.sources.io import new_work_dir, read_table, write_snapshot


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted raw version of every employee, cleaned, without the id dedupe."""
    return accepted_versions(raw_extract(spark, data_dir), DEFAULT_AS_OF)


def scd2_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 periods of department, salary, manager and status per employee."""
    return H.type2_history(versions(spark, data_dir))


def department_headcount_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose current version is in each department, after every extract day with a change."""
    return H.headcount_over_time(scd2_employee_history(spark, data_dir))


def salary_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salary change between consecutive accepted versions, with the relative raise."""
    return H.salary_changes(versions(spark, data_dir))


def manager_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of manager between consecutive accepted versions of an employee."""
    return H.manager_changes(versions(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves between statuses across consecutive accepted versions."""
    return H.status_transitions(versions(spark, data_dir))


def latest_version_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest accepted version of every employee, cleaned."""
    return H.latest_versions(versions(spark, data_dir))


def out_of_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that arrived after a later-extracted row of the same id."""
    return H.out_of_order_rows(raw_extract(spark, data_dir))


def departed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the existing target found on no raw row, with their last department and status."""
    return H.departed(read_table(spark, data_dir, "employees_current"), raw_extract(spark, data_dir))


def new_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of the extract, one per non-NULL id, from the earliest raw row."""
    result = clean_employees(raw_extract(spark, data_dir), DEFAULT_AS_OF, keep=EXTRACT_ORDER)
    return H.first_new_rows(result.clean)


def employee_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id classified as inserted, updated, unchanged or missing against the existing target."""
    return H.change_log(read_table(spark, data_dir, "employees_current"), new_clean_rows(spark, data_dir))


def upsert_clean_into_current(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The existing target with the new clean rows merged in by id (not written)."""
    return H.upsert(read_table(spark, data_dir, "employees_current"), new_clean_rows(spark, data_dir), run_ts)


def rejects_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined JSON records unpacked into the raw columns and flags."""
    return Q.unpack_records(read_table(spark, data_dir, "rejects_log"))


def rejects_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quarantined record appended by several runs, with first and last run time."""
    return Q.collapse_reruns(read_table(spark, data_dir, "rejects_log"))


def reject_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quarantine rows and distinct records per reason, with each reason's share of the day."""
    return Q.reason_trend(read_table(spark, data_dir, "rejects_log"))


def rejects_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct quarantined record re-checked at the reporting date.

    Those that pass are released: the cleaning job turns them into clean rows, written to a
    table of their own.
    """
    replayed = Q.replay(read_table(spark, data_dir, "rejects_log"), DEFAULT_AS_OF)
    write_snapshot(clean_released(replayed), f"{new_work_dir(spark, 'rejects_replay')}/employees_released")
    return replayed.select("raw_employee_id", "raw_data", "old_reason", "new_reason", "released")


def clean_released(replayed: DataFrame) -> DataFrame:
    """Released records after the whole cleaning job; of a repeated id, the first rejected stays."""
    return clean_employees(Q.released_records(replayed), DEFAULT_AS_OF, order_by=("first_rejected_at", "raw_data")).clean


def released_rejects_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of quarantined records that pass the rules today, one per raw id."""
    return clean_released(Q.replay(read_table(spark, data_dir, "rejects_log"), DEFAULT_AS_OF))
