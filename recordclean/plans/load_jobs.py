"""Jobs that write: the batch load, exports, layouts, snapshots, appends and merges.

Each job writes under a fresh folder of the session's checkpoint root (the target
tables start as copies of the given tables) and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordclean.functions.columns import as_timestamp_literal
from recordclean.operators import constraints as K
from recordclean.operators import history as H
from recordclean.operators.enforcement import LOADED, enforce_constraints
from recordclean.plans.history_jobs import new_clean_rows
from recordclean.plans.jobs import DEFAULT_RUN_TS, clean_rows, raw_extract, reject_quarantine
from recordclean.plans.pipeline import DEFAULT_AS_OF, clean_employees, run_load
from recordclean.schemas import CLEAN_SCHEMA, EXTRACT_ORDER
from recordclean.sources import io

log = logging.getLogger(__name__)


def _run_logged_load(spark: SparkSession, data_dir: str, name: str) -> str:
    work = io.new_work_dir(spark, name)
    run_load(
        raw_extract(spark, data_dir), f"{work}/employees_clean", f"{work}/employees_rejected", DEFAULT_AS_OF, DEFAULT_RUN_TS, log_path=f"{work}/load_log"
    )
    return work


def clean_employee_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch load into a fresh target and return the clean table as written."""
    return io.read_snapshot(spark, f"{_run_logged_load(spark, data_dir, 'clean_employee_load')}/employees_clean")


def load_observed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch load once and return its run log."""
    return spark.read.parquet(f"{_run_logged_load(spark, data_dir, 'load_observed_counts')}/load_log")


def ordered_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the file, line and extract time of their raw rows."""
    return clean_employees(raw_extract(spark, data_dir), DEFAULT_AS_OF, keep=EXTRACT_ORDER).clean


def load_enforced(rows: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Offer clean rows to a new table that enforces its constraints, and return each row's outcome.

    Rows it takes are written to ``target`` with the clean columns; the others go to
    ``quarantine``, with the constraint that each of them breaks.
    """
    judged = io.stage(enforce_constraints(rows), "judged")
    io.write_snapshot(io.cast_to_schema(judged.filter(F.col("outcome") == LOADED), CLEAN_SCHEMA), target)
    io.append_rows(judged.filter(F.col("outcome") != LOADED).withColumnRenamed("outcome", "broken_constraint"), quarantine)
    return judged


def constraint_enforced_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean rows into a table that enforces its constraints; one row per clean row and its outcome."""
    work = io.new_work_dir(spark, "constraint_enforced_load")
    judged = load_enforced(ordered_clean_rows(spark, data_dir), f"{work}/employees_clean", f"{work}/employees_refused")
    return judged.select("src_file", "src_line", "employee_id", "email", "outcome")


def clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table written as header CSV files, read back with the clean schema."""
    path = f"{io.new_work_dir(spark, 'clean_csv_export')}/employees_clean_csv"
    io.write_csv(clean_rows(spark, data_dir), path)
    return io.read_csv(spark, path, CLEAN_SCHEMA)


def clustered_clean_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table written partitioned by department and sorted, read back whole."""
    path = f"{io.new_work_dir(spark, 'clustered_clean_layout')}/employees_clean"
    io.write_clustered(clean_rows(spark, data_dir), path)
    return io.read_clustered(spark, path)


def reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four reporting views registered over the clean rows and rejects."""
    result = clean_employees(raw_extract(spark, data_dir), DEFAULT_AS_OF)
    views = io.register_views(spark, result.clean, result.rejected)
    return io.view_row_counts(spark, views)


def _copy_table(spark: SparkSession, data_dir: str, name: str, path: str) -> None:
    io.write_snapshot(io.read_table(spark, data_dir, name), path)


def clean_snapshot_overwrite(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Replace a copy of the existing target with the new clean rows, keeping its schema."""
    target = f"{io.new_work_dir(spark, 'clean_snapshot_overwrite')}/employees_clean"
    _copy_table(spark, data_dir, "employees_current", target)
    schema = io.read_snapshot(spark, target).schema
    rows = K.add_audit_columns(K.apply_defaults(clean_rows(spark, data_dir)), run_ts)
    log.info("constraint violations before overwrite: %s", K.violation_summary(rows).collect())
    io.write_snapshot(io.cast_to_schema(rows, schema), target)
    return io.read_snapshot(spark, target)


def quarantine_rejects(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Append this run's quarantine rows to a new rejects table and return what it holds."""
    target = f"{io.new_work_dir(spark, 'quarantine_rejects')}/employees_rejected"
    io.append_rejects(reject_quarantine(spark, data_dir), target, run_ts)
    return spark.read.parquet(target).drop("rejected_at")


def rejects_append(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Append this run's quarantine rows to a copy of the rejects table."""
    target = f"{io.new_work_dir(spark, 'rejects_append')}/employees_rejected"
    io.append_rows(io.read_table(spark, data_dir, "rejects_log"), target)
    io.append_rejects(reject_quarantine(spark, data_dir), target, run_ts)
    return spark.read.parquet(target)


def merge_into(spark: SparkSession, target: str, new_rows: DataFrame, run_ts: dt.datetime) -> None:
    """Upsert ``new_rows`` into the table at ``target`` as its next version.

    Rerunning with the same input leaves the rows unchanged.
    """
    io.write_snapshot(H.upsert(io.read_snapshot(spark, target), new_rows, run_ts), target)


def upsert_clean_into_current(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """A copy of the existing target with the new clean rows merged in by id."""
    target = f"{io.new_work_dir(spark, 'upsert_clean_into_current')}/employees_clean"
    _copy_table(spark, data_dir, "employees_current", target)
    merge_into(spark, target, new_clean_rows(spark, data_dir), run_ts)
    return io.read_snapshot(spark, target)


def incremental_load(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    state_path: str,
    since: dt.datetime,
    until: dt.datetime,
    as_of: dt.date = DEFAULT_AS_OF,
) -> None:
    """Clean the rows that arrived in ``(since, until]`` and merge them into ``target``.

    A stored high-water mark overrides ``since`` once a run has finished, and is written
    only after the merge succeeds; a rerun of an unfinished range merges the same rows
    again, which leaves the target unchanged.
    """
    mark = io.read_if_there(spark, state_path, "loaded_until timestamp_ntz").agg(F.max("loaded_until")).first()[0]
    start = max(since, mark) if mark is not None else since
    batch = raw.filter((F.col("received_at") > as_timestamp_literal(start)) & (F.col("received_at") <= as_timestamp_literal(until)))
    result = clean_employees(batch, as_of, keep=EXTRACT_ORDER)
    merge_into(spark, target, H.first_new_rows(result.clean), until)
    state = spark.range(1).select(as_timestamp_literal(until).alias("loaded_until"))
    state.write.mode("append").parquet(state_path)


def incremental_extract_load(
    spark: SparkSession,
    data_dir: str,
    since: dt.datetime = dt.datetime(2026, 12, 1),
    until: dt.datetime = dt.datetime(2027, 1, 1),
) -> DataFrame:
    """A copy of the existing target with rows that arrived in a time range cleaned and merged in."""
    work = io.new_work_dir(spark, "incremental_extract_load")
    target = f"{work}/employees_clean"
    _copy_table(spark, data_dir, "employees_current", target)
    incremental_load(spark, raw_extract(spark, data_dir), target, f"{work}/_load_state", since, until)
    return io.read_snapshot(spark, target)
