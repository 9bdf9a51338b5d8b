"""Keep one row per key in an explicit order, and related set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordclean.schemas import EXTRACT_ORDER


def _order(order_by: Sequence[str | Column], descending: bool = False) -> list[Column]:
    cols = []
    for c in order_by:
        c = F.col(c) if isinstance(c, str) else c
        cols.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    return cols


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] = EXTRACT_ORDER,
    descending: bool = False,
) -> DataFrame:
    """Keep the first whole row of every key under ``order_by`` (NULL keys form one group).

    Written as ``row_number() == 1`` so Spark plans a map-side group limit before the
    shuffle: every map task forwards at most one row per key, which keeps a hot key (such
    as the NULL id) from flooding a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order_by, descending))
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def first_rows_with_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = EXTRACT_ORDER, count_as: str = "_copies"
) -> DataFrame:
    """Like :func:`dedupe_by_key`, with the number of rows that each kept row stands for.

    An aggregation combined map-side, so a hot key forwards one row per task. The counts add
    up to all input rows, which tells their number without reading them a second time.
    """
    ranked = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in order_by]).alias("order")
    first = F.min(F.struct(ranked, F.struct(*df.columns).alias("row"))).alias("first")
    return df.groupBy(*keys).agg(first, F.count(F.lit(1)).alias(count_as)).select("first.row.*", count_as)


def drop_repeated_lines(df: DataFrame, line_keys: Sequence[str] = ("src_file", "src_line")) -> DataFrame:
    """Remove lines delivered twice: rows equal in their file and line are copies."""
    return df.dropDuplicates(list(line_keys))
