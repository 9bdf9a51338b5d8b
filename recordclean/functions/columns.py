"""Column expressions that clean and derive personnel fields.

Every function maps Columns (or column names) to a Column built from Spark's built-in
functions, so it runs inside whole-stage code generation. None of them throws on bad
input: unparsable values become NULL (``try_cast`` / ``try_to_date``), which keeps the
operators safe under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordclean.schemas import BAND_HIGH, BAND_LOW

ColumnOrName = Column | str

# A strict ISO calendar date: four digits, dash, two digits, dash, two digits, nothing else.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd"
DAYS_PER_YEAR = 365.25


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(value: dt.date | str | Column) -> Column:
    """A date literal from a ``date`` or an ISO string; a column of dates stays as it is."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_timestamp_literal(value: dt.datetime | str) -> Column:
    """A timestamp-without-zone literal from a ``datetime`` or an ISO string.

    Built from text, so neither the Python process's nor the session's time zone can
    shift the wall-clock value.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def proper_name(c: ColumnOrName) -> Column:
    """Trim spaces, then capitalise each space-separated word and lower-case the rest."""
    return F.initcap(F.trim(_col(c)))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by one space."""
    return F.concat_ws(" ", _col(first), _col(last))


def normalize_email(c: ColumnOrName) -> Column:
    """Trim spaces and lower-case."""
    return F.lower(F.trim(_col(c)))


def email_domain(c: ColumnOrName) -> Column:
    """Text after the first ``@``, without a final line feed; empty when there is no ``@``."""
    return F.regexp_extract(_col(c), r"@(.+)$", 1)


def strip_money(c: ColumnOrName) -> Column:
    """Keep only ASCII digits and dots: ``$75,000`` becomes ``75000``."""
    return F.regexp_replace(_col(c), r"[^0-9.]", "")


def parse_money(c: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """Scrubbed money text as a decimal, half up; NULL when empty, malformed or too large."""
    return strip_money(c).try_cast(f"decimal({precision},{scale})")


def salary_band(
    c: ColumnOrName,
    low: int = BAND_LOW,
    high: int = BAND_HIGH,
    null_label: str | None = "Senior",
) -> Column:
    """Junior below ``low``, Mid up to and including ``high``, Senior above.

    A NULL amount falls through to ``null_label`` (Senior by default, as the cleaning job
    has always done).
    """
    c = _col(c)
    band = F.when(c < low, F.lit("Junior")).when(c <= high, F.lit("Mid"))
    if null_label == "Senior":
        return band.otherwise(F.lit("Senior"))
    return band.when(c.isNotNull(), F.lit("Senior")).otherwise(F.lit(null_label))


def parse_date(c: ColumnOrName) -> Column:
    """Date from exact ``yyyy-MM-dd`` text that names a real calendar day; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(STRICT_DATE_PATTERN), F.try_to_date(c, DATE_FORMAT))


def age_years(birth: ColumnOrName, as_of: dt.date | str) -> Column:
    """Whole years from ``birth`` to ``as_of``: elapsed days over 365.25, floored."""
    days = F.datediff(as_date_literal(as_of), _col(birth))
    return F.floor(days / F.lit(DAYS_PER_YEAR)).cast("int")


def tenure_years(hire: ColumnOrName, as_of: dt.date | str) -> Column:
    """Years from ``hire`` to ``as_of`` to one decimal, half up; NULL from 99.95 years."""
    days = F.datediff(as_date_literal(as_of), _col(hire))
    return (days / F.lit(DAYS_PER_YEAR)).try_cast("decimal(3,1)")


def whole_years(start: ColumnOrName, as_of: dt.date | str) -> Column:
    """Whole years from a date to ``as_of`` (days over 365.25, floored)."""
    return age_years(start, as_of)


def normalize_status(c: ColumnOrName) -> Column:
    """``ACTIVE``, `` active`` and ``Active`` all become ``Active``; NULL stays NULL."""
    return F.initcap(F.lower(F.trim(_col(c))))


def parse_id(c: ColumnOrName) -> Column:
    """Whole-number id text (surrounding blanks allowed) as int; anything else NULL."""
    return _col(c).try_cast("int")


def parse_optional_id(c: ColumnOrName) -> Column:
    """Like :func:`parse_id`, with an empty text treated as missing."""
    c = _col(c)
    return F.nullif(c, F.lit("")).try_cast("int")


def impute_email(c: ColumnOrName, default: str = "unknown@company.com") -> Column:
    """Replace a NULL or empty email with a placeholder address."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def impute_salary(c: ColumnOrName, default: int = 50000) -> Column:
    """Whole-number salary from money text; NULL, the text ``NULL`` or junk become ``default``."""
    amount = strip_money(c).try_cast("decimal(18,2)")
    return F.coalesce(amount.try_cast("bigint"), F.lit(default).cast("bigint"))


def canonical_text(c: ColumnOrName) -> Column:
    """Blank-trimmed, lower-cased text used to compare spellings."""
    return F.lower(F.trim(_col(c)))
