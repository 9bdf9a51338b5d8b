"""Validation predicates and the ordered rule list that picks a rejection reason."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordclean.functions.columns import ColumnOrName, _col, as_date_literal, parse_date
from recordclean.schemas import REASON_EMAIL, REASON_FUTURE, REASON_MISSING, REQUIRED_COLUMNS

# Address pattern of the cleaning job. It is applied to the untrimmed text, so padded
# addresses fail; the end anchor also accepts one final line feed, like Java's ``$``.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}\n?\z"


def is_valid_email(c: ColumnOrName) -> Column:
    """True when the text matches :data:`EMAIL_PATTERN`; NULL for a NULL email."""
    return _col(c).rlike(EMAIL_PATTERN)


def is_future_date(c: ColumnOrName, as_of: dt.date | str) -> Column:
    """True when the text is a strict date after ``as_of``; NULL when missing or unparsable."""
    return parse_date(c) > as_date_literal(as_of)


def missing_any(*cols: ColumnOrName) -> Column:
    """True when any of the columns is NULL (an empty or blank string is a value)."""
    return reduce(lambda a, b: a | b, [_col(c).isNull() for c in cols])


@dataclass(frozen=True)
class Rule:
    """A named validation rule: ``fails`` is true when a row breaks it (NULL passes)."""

    reason: str
    fails: Column


def first_failing(rules: list[Rule]) -> Column:
    """The reason of the first rule that fails, or NULL when every rule passes."""
    expr = None
    for rule in rules:
        expr = F.when(rule.fails, F.lit(rule.reason)) if expr is None else expr.when(rule.fails, F.lit(rule.reason))
    return expr if expr is not None else F.lit(None).cast("string")


def rule_flags(as_of: dt.date | str) -> dict[str, Column]:
    """The three flags of the cleaning job, under the names kept in quarantined records."""
    return {
        "_email_valid": is_valid_email("email"),
        "_hire_future": is_future_date("hire_date", as_of),
        "_missing_required": missing_any(*REQUIRED_COLUMNS),
    }


def default_rules() -> list[Rule]:
    """Missing field outranks a bad email, which outranks a future hire date."""
    return [
        Rule(REASON_MISSING, F.col("_missing_required")),
        Rule(REASON_EMAIL, ~F.col("_email_valid")),
        Rule(REASON_FUTURE, F.col("_hire_future")),
    ]
