"""Data-quality jobs: constraint checks on the clean table and profiles of the raw extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordclean.operators import constraints as K
from recordclean.operators import profiling as P
from recordclean.plans.jobs import DEFAULT_RUN_TS, clean_rows, cleaned, raw_extract
from recordclean.schemas import RAW_COLUMNS


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ids that are NULL or held by several clean rows."""
    return K.check_primary_key(clean_rows(spark, data_dir))


def duplicate_clean_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned emails held by more than one clean row, with the ids holding them."""
    return K.check_unique(clean_rows(spark, data_dir), "email")


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean row and declared NOT NULL column that is NULL."""
    return K.check_not_null(clean_rows(spark, data_dir))


def max_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean values longer than the target's declared character limits."""
    return K.check_max_length(clean_rows(spark, data_dir))


def audited_clean_rows(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean rows with the status default applied when absent and audit times stamped."""
    return K.add_audit_columns(K.apply_defaults(clean_rows(spark, data_dir)), run_ts)


def id_reuse_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ids carried by two or more different people."""
    return P.id_reuse_conflicts(raw_extract(spark, data_dir))


def dedupe_raw_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw row kept for each raw id text before validation."""
    return cleaned(spark, data_dir).deduplicated


def email_validity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw row's untrimmed email matches the address pattern."""
    return P.email_validity(raw_extract(spark, data_dir))


def reject_reason_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three rule flags and the first failing reason of every kept raw row."""
    return cleaned(spark, data_dir).flagged.select(
        "src_file",
        "src_line",
        "employee_id",
        F.col("_missing_required").alias("missing_required"),
        F.col("_email_valid").alias("email_valid"),
        F.col("_hire_future").alias("hire_future"),
        F.col("_reject_reason").alias("reason"),
    )


def salary_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw salary text with its frequency, parsed amount and band."""
    return P.salary_parse_audit(raw_extract(spark, data_dir))


def status_normalisation_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw status spelling with its normalised form and frequency."""
    return P.status_map(raw_extract(spark, data_dir))


def unparsable_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hire and birth date texts that are not strict calendar dates, with counts."""
    return P.unparsable_dates(raw_extract(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: rows, NULLs, blanks, distinct values, lengths and non-ASCII values."""
    return P.column_profile(raw_extract(spark, data_dir), RAW_COLUMNS)


def department_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw department spellings grouped by their trimmed lower-case form."""
    return P.spelling_variants(raw_extract(spark, data_dir), "department")


def quarantine_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows per extract file and reason, to send bad files back to their producers."""
    return P.quarantine_by_file(cleaned(spark, data_dir).flagged)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered more than once, identical in every column."""
    return P.exact_duplicates(raw_extract(spark, data_dir))


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: rows, repeated lines, dedupe survivors and rejects per reason."""
    raw = raw_extract(spark, data_dir)
    return P.file_scorecard(raw, cleaned(spark, data_dir).flagged)


def approx_distinct_emails_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct normalised emails per domain (HyperLogLog++)."""
    return P.approx_distinct_by_domain(raw_extract(spark, data_dir))


def approx_top_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw manager ids on at least one percent of raw rows, with their counts."""
    return P.heavy_hitters(raw_extract(spark, data_dir), "manager_id", 0.01)



def constraint_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many keys or rows of the clean table break each declared constraint."""
    return K.violation_summary(clean_rows(spark, data_dir))
