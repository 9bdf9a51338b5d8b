"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a Spark session and the folder holding the tables (``employees_raw``,
``roster_extract``, ``employees_current``, ``rejects_log``, ``feed_files``) and returns
a DataFrame. Jobs that write (loads, exports, merges) write under a fresh folder of the
session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordclean.operators import reports as R
from recordclean.operators.sampling import sample_per_group
from recordclean.plans.pipeline import DEFAULT_AS_OF, CleanResult, clean_employees, stage_counts
from recordclean.sources.io import read_table

DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, 2, 0, 0)


def raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees_raw")


def cleaned(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> CleanResult:
    return clean_employees(raw_extract(spark, data_dir), as_of)


def clean_rows(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The typed clean table of the extract (no write)."""
    return cleaned(spark, data_dir, as_of).clean


def reject_quarantine(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quarantine rows of the extract: raw id, first failing rule and the raw record as JSON."""
    return cleaned(spark, data_dir, as_of).rejected


def dept_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, pay range and mean tenure per department of the clean table, largest first."""
    return R.dept_summary(clean_rows(spark, data_dir))


def salary_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and mean salary per pay band, lowest mean first."""
    return R.salary_band_summary(clean_rows(spark, data_dir))


def load_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the cleaning job: raw, deduplicated, accepted, rejected per reason."""
    raw = raw_extract(spark, data_dir)
    return stage_counts(raw, clean_employees(raw).flagged)


def clean_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean rows."""
    return R.clean_count(clean_rows(spark, data_dir))


def band_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per pay band."""
    return R.band_counts(clean_rows(spark, data_dir))


def dept_avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean clean salary per department, rounded half up to cents."""
    return R.dept_avg_salary(clean_rows(spark, data_dir))


def preview_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five clean rows by id, email and name, for a quick look after a load."""
    order = [F.col("employee_id").asc_nulls_last(), F.col("email").asc_nulls_last(), F.col("full_name").asc_nulls_last()]
    return R.preview(clean_rows(spark, data_dir), order)


def preview_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five quarantine rows by raw id (NULL first) and record, for review."""
    order = [F.col("raw_employee_id").asc_nulls_first(), F.col("raw_data").asc_nulls_last()]
    return R.preview(reject_quarantine(spark, data_dir), order)


def headcount_by_dept_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean headcount per department and status, with department subtotals and a grand total."""
    return R.headcount_by_dept_status(clean_rows(spark, data_dir))


def hires_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires per department and month with a running total per department."""
    return R.hires_by_month(clean_rows(spark, data_dir))


def tenure_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per whole year of tenure and their share of all clean rows."""
    return R.tenure_distribution(clean_rows(spark, data_dir))


def age_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and mean salary per ten-year age band."""
    return R.age_band_distribution(clean_rows(spark, data_dir))


def attrition_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each department whose status is Terminated or Inactive."""
    return R.attrition_by_department(clean_rows(spark, data_dir))


def pay_band_mix_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean headcount per department and pay band, as columns, with the total."""
    return R.pay_band_mix(clean_rows(spark, data_dir))


def email_domain_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and distinct addresses per email domain."""
    return R.email_domain_headcount(clean_rows(spark, data_dir))


def top_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten email domains with most clean rows, ranked."""
    return R.top_email_domains(clean_rows(spark, data_dir))


def salary_outliers_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean salaries more than three standard deviations from their department's mean."""
    return R.salary_outliers(clean_rows(spark, data_dir))


def salary_percentiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of clean salary per department."""
    return R.salary_percentiles(clean_rows(spark, data_dir))


def approx_salary_quantiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 90th percentile per department from a quantile sketch."""
    return R.approx_salary_quantiles(clean_rows(spark, data_dir))


def reject_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows and rejects per reason for each raw department text."""
    return R.reject_rate_by_department(cleaned(spark, data_dir).flagged)


def sampled_rejects_for_review(spark: SparkSession, data_dir: str, seed: int = 20270101, per_reason: int = 50) -> DataFrame:
    """Up to 50 quarantine rows per reason, drawn reproducibly for manual review."""
    return sample_per_group(reject_quarantine(spark, data_dir), "rejection_reason", per_reason, seed)
