"""The second HR system's roster: repair profile, common directory shape and cross-matching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.functions import columns as C
from recordclean.functions.columns import as_date_literal, as_timestamp_literal
from recordclean.schemas import ROSTER_COLUMNS

PLACEHOLDER_EMAIL = "unknown@company.com"


def repair_profile(
    roster: DataFrame,
    as_of: dt.date | str,
    run_ts: dt.datetime | str,
    keep_status: tuple[str, ...] = ("active",),
    default_salary: int = 50000,
    band_low: int = 60000,
    band_high: int = 80000,
) -> DataFrame:
    """Keep active staff, fill missing email and salary, band pay and stamp validity.

    Text columns stay as given apart from the filled email; salary becomes a whole
    number; ``is_valid`` says the id, names and hire date are present and the hire date
    is not after ``as_of``.
    """
    active = roster.filter(C.canonical_text("status").isin(*keep_status))
    salary = C.impute_salary("salary", default_salary)
    hire = C.parse_date("hire_date")
    valid = (
        F.col("employee_id").isNotNull()
        & F.col("first_name").isNotNull()
        & F.col("last_name").isNotNull()
        & F.col("hire_date").isNotNull()
        & F.coalesce(hire <= as_date_literal(as_of), F.lit(True))
    )
    return active.select(
        "employee_id",
        "first_name",
        "last_name",
        C.impute_email("email", PLACEHOLDER_EMAIL).alias("email"),
        "department",
        salary.alias("salary"),
        "hire_date",
        "manager_id",
        "status",
        C.full_name("first_name", "last_name").alias("full_name"),
        C.salary_band(salary, band_low, band_high).alias("salary_band"),
        C.whole_years(hire, as_of).alias("experience_years"),
        as_timestamp_literal(run_ts).alias("processed_at"),
        valid.alias("is_valid"),
    )


def roster_id(c: str = "employee_id") -> F.Column:
    """Roster id with blanks trimmed and letters upper-cased."""
    return F.upper(F.trim(F.col(c)))


def directory(clean: DataFrame, repaired_roster: DataFrame) -> DataFrame:
    """Both systems' staff in one shape, tagged by source; no matching across sources."""
    hris = clean.select(
        F.lit("hris").alias("source"),
        F.col("employee_id").cast("string").alias("staff_id"),
        "full_name",
        "email",
        "department",
        F.col("salary").cast("decimal(10,2)").alias("salary"),
        "salary_band",
        C.normalize_status("status").alias("status"),
        "hire_date",
    )
    roster = repaired_roster.select(
        F.lit("roster").alias("source"),
        roster_id().alias("staff_id"),
        "full_name",
        "email",
        "department",
        F.col("salary").try_cast("decimal(10,2)").alias("salary"),
        "salary_band",
        C.normalize_status("status").alias("status"),
        C.parse_date("hire_date").alias("hire_date"),
    )
    return hris.unionByName(roster)


def matchable_email(c: str = "email") -> F.Column:
    """Trimmed, lower-cased email; NULL when empty or the placeholder, so it never matches."""
    e = F.lower(F.trim(F.col(c)))
    return F.when((e != "") & (e != PLACEHOLDER_EMAIL), e)


def email_matches(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Pairs of clean rows and distinct roster rows sharing a normalised email."""
    left = clean.select(matchable_email().alias("email"), "employee_id", F.col("department").alias("_ld")).filter(
        F.col("email").isNotNull()
    )
    right = (
        roster.distinct()
        .select(matchable_email().alias("email"), roster_id().alias("roster_id"), F.col("department").alias("_rd"))
        .filter(F.col("email").isNotNull())
    )
    same = F.when(
        F.col("_ld").isNotNull() & F.col("_rd").isNotNull(), C.canonical_text("_ld") == C.canonical_text("_rd")
    )
    return left.join(right, "email").select("email", "employee_id", "roster_id", same.alias("same_department"))


def id_collisions(roster: DataFrame) -> DataFrame:
    """Normalised roster ids held by two or more distinct raw rows."""
    whole = F.struct(*[F.col(c) for c in ROSTER_COLUMNS])
    per_id = roster.groupBy(roster_id().alias("roster_id")).agg(
        F.count_distinct(whole).alias("_distinct_rows"),
        F.count_distinct("employee_id").alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("first_name", "last_name")).alias("people"),
    )
    return per_id.filter(F.col("_distinct_rows") >= 2).drop("_distinct_rows")
