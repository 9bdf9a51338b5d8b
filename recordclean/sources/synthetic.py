"""Dirty employee records made from any keyed table, deterministically by key.

Every choice is a function of the row's integer key (and of a grouping key for the
organisation fields), so the output does not depend on partitioning and any table of
any size can be turned into test input for the cleaning rules. Defects follow the
kinds the cleaning job has to handle: reused ids, missing fields, malformed or
upper-case emails, unparsable and future dates, four money formats and the text NULL,
mixed-case statuses and names with blanks, hyphens and apostrophes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DirtProfile:
    """Value lists and the moduli at which each defect is planted."""

    # Made-up given and family names, with case and blank noise.
    first_names: Sequence[str] = ("ada", "MARY ANN", "jean-luc", "Omar", " li ", "ZOE", "iVan")
    last_names: Sequence[str] = ("stone", "O'HARA", "de la cruz", " Kim", "NOVAK")
    # Email hosts; one is upper case.
    domains: Sequence[str] = ("example.com", "EXAMPLE.COM", "example.org", "example.net")
    # Departments and statuses of the source HR system, statuses in mixed case.
    departments: Sequence[str] = ("IT", "Analytics", "HR", "Finance", "Marketing", "Operations", "Legal")
    statuses: Sequence[str] = ("Active", "active", "ACTIVE", "Inactive", "inactive", "Terminated")
    states: Sequence[str] = ("NY", "CA", "TX")
    first_id: int = 1001
    null_id_every: int = 499
    reused_id_every: int = 37
    null_first_every: int = 211
    null_last_every: int = 223
    shared_local_every: int = 101
    email_kinds: int = 11
    null_hire_every: int = 227
    text_hire_every: int = 229
    null_salary_every: int = 97
    text_salary_every: int = 89
    low_cut_every: int = 233
    high_cut_every: int = 239
    salary_base: int = 35000
    salary_span: int = 115001
    salary_step: int = 7919
    null_manager_every: int = 19
    managers: int = 29
    null_address_every: int = 31
    long_state_every: int = 241
    null_zip_every: int = 47
    birth_start: str = "1941-04-01"
    birth_span_days: int = 14610
    null_status_every: int = 251


def _pick(values: Sequence[str], index: Column) -> Column:
    # The explicit NULL guard matters: the optimizer may rewrite a lookup into a literal
    # array as a CASE chain whose last branch would catch a NULL index.
    return F.when(index.isNotNull(), F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int")))


def _every(k: Column, n: int, r: int = 0) -> Column:
    return F.pmod(k, F.lit(n)) == r


def _money_text(amount: Column, style: Column) -> Column:
    """One of four spellings of a whole amount: 75000, $75000, 75,000 or $75,000."""
    plain = amount.cast("string")
    grouped = F.format_number(amount, 0)
    return (
        F.when(style == 0, plain)
        .when(style == 1, F.concat(F.lit("$"), plain))
        .when(style == 2, grouped)
        .otherwise(F.concat(F.lit("$"), grouped))
    )


def synthesize_employees(
    base: DataFrame,
    key: str,
    group_key: str,
    date_col: str,
    profile: DirtProfile = DirtProfile(),
    order_col: str = "record_order",
) -> DataFrame:
    """Map each base row to a fifteen-column raw employee record with planted defects.

    ``key`` is a dense integer row key, ``group_key`` drives organisation fields (title,
    department, city, state) and ``date_col`` supplies the hire date. ``order_col``
    carries the key so the dedupe can keep the first record of a reused id.
    """
    p = profile
    k = F.col(key).cast("long")
    c = F.col(group_key).cast("long")
    local = F.concat(F.lit("User"), F.when(_every(k, p.shared_local_every, p.shared_local_every - 1), k - 4).otherwise(k))
    kind = F.pmod(k, F.lit(p.email_kinds))
    email = (
        F.when(kind == 0, F.lit(None).cast("string"))
        .when(kind == 1, local)
        .when(kind == 2, F.concat(local, F.lit("@host")))
        .otherwise(F.concat(local, F.lit("@"), _pick(p.domains, F.pmod(k, F.lit(len(p.domains))))))
    )
    amount = (
        F.when(_every(k, p.low_cut_every), F.lit(50000).cast("long"))
        .when(_every(k, p.high_cut_every), F.lit(80000).cast("long"))
        .otherwise(p.salary_base + F.pmod(k * p.salary_step, F.lit(p.salary_span)))
    )
    salary = (
        F.when(_every(k, p.null_salary_every), F.lit(None).cast("string"))
        .when(_every(k, p.text_salary_every), F.lit("NULL"))
        .otherwise(_money_text(amount, F.pmod(F.pmod(k, F.lit(13)), F.lit(4))))
    )
    null = F.lit(None).cast("string")
    record = {
        "employee_id": F.when(_every(k, p.null_id_every, p.null_id_every - 1), null)
        .when(_every(k, p.reused_id_every, p.reused_id_every - 1), (k + p.first_id - 1).cast("string"))
        .otherwise((k + p.first_id).cast("string")),
        "first_name": F.when(_every(k, p.null_first_every), null).otherwise(
            _pick(p.first_names, F.pmod(k, F.lit(len(p.first_names))))
        ),
        "last_name": F.when(_every(k, p.null_last_every), null).otherwise(_pick(p.last_names, F.pmod(k, F.lit(len(p.last_names))))),
        "email": email,
        "hire_date": F.when(_every(k, p.null_hire_every), null)
        .when(_every(k, p.text_hire_every), F.lit("n/a"))
        .otherwise(F.date_format(F.col(date_col), "yyyy-MM-dd")),
        "job_title": F.concat(F.lit("Role "), F.pmod(c, F.lit(10)).cast("string")),
        "department": _pick(p.departments, F.pmod(c, F.lit(len(p.departments)))),
        "salary": salary,
        "manager_id": F.when(_every(k, p.null_manager_every), null).otherwise(
            (F.pmod(k, F.lit(p.managers)) + p.first_id).cast("string")
        ),
        "address": F.when(_every(k, p.null_address_every), null).otherwise(
            F.concat((F.pmod(k, F.lit(900)) + 1).cast("string"), F.lit(" Test St"))
        ),
        "city": F.concat(F.lit("City "), F.pmod(c, F.lit(50)).cast("string")),
        "state": F.when(_every(k, p.long_state_every), F.lit("TEXAS")).otherwise(_pick(p.states, F.pmod(c, F.lit(len(p.states))))),
        "zip_code": F.when(_every(k, p.null_zip_every), null).otherwise(
            F.lpad(F.pmod(k * 31, F.lit(100000)).cast("string"), 5, "0")
        ),
        "birth_date": F.date_format(
            F.date_add(F.lit(p.birth_start).cast("date"), F.pmod(k * 131, F.lit(p.birth_span_days)).cast("int")), "yyyy-MM-dd"
        ),
        "status": F.when(_every(k, p.null_status_every), null).otherwise(
            _pick(p.statuses, F.pmod(F.pmod(k, F.lit(17)), F.lit(len(p.statuses))))
        ),
    }
    return base.select(*[v.alias(n) for n, v in record.items()], k.alias(order_col))
