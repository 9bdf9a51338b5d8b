"""Flag raw rows, split them, clean the accepted ones and quarantine the rest."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.functions import columns as C
from recordclean.functions.rules import Rule, default_rules, first_failing, rule_flags
from recordclean.schemas import CLEAN_COLUMNS, FLAG_COLUMNS, RAW_COLUMNS


def flag_rows(df: DataFrame, as_of: dt.date | str, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Add ``_email_valid``, ``_hire_future``, ``_missing_required`` and ``_reject_reason``.

    The reason is the first failing rule; callers may append stricter rules after the
    three built-in ones.
    """
    flagged = df.withColumns(rule_flags(as_of))
    return flagged.withColumn("_reject_reason", first_failing(default_rules() + list(extra_rules)))


def split_valid(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (no reason) and rejected rows (a reason); disjoint and complete."""
    reason = F.col("_reject_reason")
    return flagged.filter(reason.isNull()), flagged.filter(reason.isNotNull())


def clean_columns(as_of: dt.date | str) -> dict[str, F.Column]:
    """Expressions of the twenty clean columns over raw text columns."""
    first = C.proper_name("first_name")
    last = C.proper_name("last_name")
    email = C.normalize_email("email")
    salary = C.parse_money("salary")
    hire = C.parse_date("hire_date")
    birth = C.parse_date("birth_date")
    return {
        "employee_id": C.parse_id("employee_id"),
        "first_name": first,
        "last_name": last,
        "full_name": C.full_name(first, last),
        "email": email,
        "email_domain": C.email_domain(email),
        "hire_date": hire,
        "job_title": F.col("job_title"),
        "department": F.col("department"),
        "salary": salary,
        "salary_band": C.salary_band(salary),
        "manager_id": C.parse_optional_id("manager_id"),
        "address": F.col("address"),
        "city": F.col("city"),
        "state": F.col("state"),
        "zip_code": F.col("zip_code"),
        "birth_date": birth,
        "age": C.age_years(birth, as_of),
        "tenure_years": C.tenure_years(hire, as_of),
        "status": C.normalize_status("status"),
    }


def clean_accepted(accepted: DataFrame, as_of: dt.date | str, keep: Sequence[str] = ()) -> DataFrame:
    """Normalise and enrich accepted rows into the twenty clean columns, in table order.

    ``keep`` names extra input columns (such as provenance) to carry after them.
    """
    exprs = clean_columns(as_of)
    return accepted.select(*[exprs[c].alias(c) for c in CLEAN_COLUMNS], *keep)


def quarantine_rows(rejected: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw id, reason and the whole flagged raw record as JSON (NULL fields left out), and the columns in ``keep``."""
    record = F.struct(*[F.col(c) for c in RAW_COLUMNS], *[F.col(c) for c in FLAG_COLUMNS])
    return rejected.select(
        F.col("employee_id").alias("raw_employee_id"),
        F.col("_reject_reason").alias("rejection_reason"),
        F.to_json(record).alias("raw_data"),
        *keep,
    )
