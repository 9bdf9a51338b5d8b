"""Table constraints as data-quality checks that return the violating rows or keys.

A relational target enforces keys, NOT NULL and VARCHAR limits at insert time; these
operators find the same violations in a DataFrame so any sink can be checked before a
write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.functions.columns import as_timestamp_literal
from recordclean.schemas import AUDIT_COLUMNS, DEFAULTS, LENGTH_LIMITS, NOT_NULL_COLUMNS


def check_primary_key(df: DataFrame, keys: Sequence[str] = ("employee_id",)) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counts.filter(any_null | (F.col("rows") > 1))


def check_unique(df: DataFrame, column: str = "email", id_column: str = "employee_id") -> DataFrame:
    """Non-NULL values held by two or more rows, with the sorted distinct ids holding them.

    Values are counted first (combined map-side); ids are gathered only for the repeated
    values, so the common case of a unique value never builds a list.
    """
    present = df.filter(F.col(column).isNotNull())
    repeated = present.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    ids = (
        present.join(repeated.select(column), column, "left_semi")
        .groupBy(column)
        .agg(F.sort_array(F.collect_set(id_column)).alias("ids"))
    )
    return repeated.join(ids, column).select(column, "rows", "ids")


def check_not_null(df: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS, id_column: str = "employee_id") -> DataFrame:
    """One row per row and declared NOT NULL column that is NULL."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(id_column, F.explode(names).alias("column_name"))


def check_max_length(df: DataFrame, limits: Mapping[str, int] = LENGTH_LIMITS, id_column: str = "employee_id") -> DataFrame:
    """One row per row and column whose text is longer (in characters) than its limit."""
    entries = F.array_compact(
        F.array(
            *[
                F.when(
                    F.char_length(F.col(c)) > n,
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.char_length(F.col(c)).alias("length")),
                )
                for c, n in limits.items()
            ]
        )
    )
    return df.select(id_column, F.inline(entries))


def apply_defaults(df: DataFrame, defaults: Mapping[str, object] = DEFAULTS) -> DataFrame:
    """Supply column defaults for columns absent from ``df``; explicit NULLs stay NULL."""
    missing = {name: F.lit(value) for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def add_audit_columns(df: DataFrame, run_ts: dt.datetime | str, names: Sequence[str] = AUDIT_COLUMNS) -> DataFrame:
    """Stamp insert-time audit columns with the run time (timestamp without zone)."""
    return df.withColumns({name: as_timestamp_literal(run_ts) for name in names})


def violation_summary(
    df: DataFrame,
    keys: Sequence[str] = ("employee_id",),
    unique: str = "email",
    not_null: Sequence[str] = NOT_NULL_COLUMNS,
    limits: Mapping[str, int] = LENGTH_LIMITS,
) -> DataFrame:
    """Counts of key, uniqueness, NOT NULL and length violations, one row per check.

    Keys and unique values are counted in one aggregation, which also carries the NOT NULL and
    length violations of each row, so the table is read and shuffled once.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    nulls = sum((F.col(c).isNull().cast("bigint") for c in not_null), F.lit(0).cast("bigint"))
    too_long = sum((F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)).cast("bigint") for c, n in limits.items()), F.lit(0).cast("bigint"))
    none = F.lit(0).cast("bigint")
    key = F.struct(F.lit(True).alias("is_key"), F.to_json(F.struct(*keys)).alias("value"), any_null.alias("broken"), nulls.alias("nulls"), too_long.alias("too_long"))
    value = F.struct(F.lit(False).alias("is_key"), F.col(unique).cast("string").alias("value"), F.lit(False).alias("broken"), none.alias("nulls"), none.alias("too_long"))
    counts = (
        df.select(F.inline(F.array(key, value)))
        .groupBy("is_key", "value", "broken")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("nulls").alias("nulls"), F.sum("too_long").alias("too_long"))
    )
    found = {
        "primary_key": F.count_if(F.col("is_key") & (F.col("broken") | (F.col("n") > 1))),
        "unique": F.count_if(~F.col("is_key") & F.col("value").isNotNull() & (F.col("n") > 1)),
        "not_null": F.coalesce(F.sum("nulls"), none),
        "max_length": F.coalesce(F.sum("too_long"), none),
    }
    totals = counts.agg(*[total.alias(name) for name, total in found.items()])
    return totals.select(F.inline(F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("violations")) for name in found])))
