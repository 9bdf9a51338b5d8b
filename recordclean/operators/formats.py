"""How values are written, and when a source changes that."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_shape(c: str | Column) -> Column:
    """The pattern of a text: ``$75,000`` gives ``$9,9``.

    ASCII digits become 9, ASCII letters a, characters beyond ASCII u; then every run of one
    character shrinks to a single one. NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    plain = F.translate(c, string.ascii_letters + string.digits, "a" * 52 + "9" * 10)
    return F.regexp_replace(F.regexp_replace(plain, r"[^\x00-\x7F]", "u"), r"(?s)(.)\1+", "$1")


def format_drift(rows: DataFrame, columns: Sequence[str], time: str = "extracted_at") -> DataFrame:
    """Per month and column: value shapes, those never seen before, and the distance to the month before.

    The distance is half the sum of absolute differences between the shares that each shape has
    of the rows, from 0 (nothing changed) to 1 (no shape in common); NULL in the first month.
    Months without rows are passed over. Only counts of shapes are shuffled, not values.
    """
    month = F.trunc(F.col(time), "month").alias("month")
    shapes = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), value_shape(c).alias("shape")) for c in columns]))
    counts = rows.select(month, shapes).groupBy("month", "column_name", "shape").agg(F.count(F.lit(1)).alias("n"))
    of_shape, of_month = Window.partitionBy("column_name", "shape"), Window.partitionBy("column_name", "month")
    counts = counts.withColumns(
        {"is_new": F.col("month") == F.min("month").over(of_shape), "share": F.col("n") / F.sum("n").over(of_month)}
    )
    # A handful of months, so their order is a small sort.
    months = rows.select(month).distinct().withColumn("next_month", F.lead("month").over(Window.orderBy("month")))
    later = counts.join(F.broadcast(months), "month").filter("next_month IS NOT NULL")
    own = counts.select("month", "column_name", "shape", "n", "is_new", "share", F.lit(False).alias("before"))
    past = later.select(
        F.col("next_month").alias("month"), "column_name", "shape", F.lit(0).cast("bigint").alias("n"), F.lit(False).alias("is_new"), (-F.col("share")).alias("share"), F.lit(True).alias("before")
    )
    pairs = own.unionByName(past).groupBy("month", "column_name", "shape").agg(
        F.sum("n").alias("n"), F.max("is_new").alias("is_new"), F.abs(F.sum("share")).alias("change"), F.max("before").alias("before")
    )
    per_month = pairs.groupBy("month", "column_name").agg(
        F.count_if(F.col("n") > 0).alias("shapes"),
        F.count_if("is_new").alias("new_shapes"),
        F.sum(F.when(F.col("is_new"), F.col("n")).otherwise(0)).alias("new_rows"),
        F.when(F.max("before"), F.sum("change") / 2).alias("distance"),
    )
    return per_month.select("month", "column_name", "shapes", "new_shapes", "new_rows", "distance")
