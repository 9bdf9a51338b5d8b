"""Pair each row with its predecessor in a per-key order, without one window per key.

A window partitioned by key sends all rows of a key to one task, so a key holding a
third of the rows would be sorted by one task. Two ways around it:

* ``bucket`` given (a column that never decreases along the order within a key, such
  as the extract day): windows run per (key, bucket), so a hot key is split by bucket;
  the first row of each bucket takes the last row of the key's previous non-empty
  bucket, found from a one-row-per-bucket aggregate. The input is staged once; this
  costs one full shuffle plus small ones.
* no bucket: rows are range partitioned and sorted on (key, order) across all tasks,
  numbered in that global order and joined to the row numbered one lower. A hot key
  spans several range partitions and the join key (the row number) is uniform; the
  numbered rows are staged as Parquet so both sides see the same numbering. This works
  for any order but costs about three shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordclean.sources.io import stage


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    descending: bool = False,
    prefix: str = "prev_",
    partitions: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: the value on the previous row of the same key.

    ``order`` must make rows of a key distinct. With ``descending`` the previous row is
    the next one in ascending order. ``prefix + "exists"`` tells whether there is one.
    With ``bucket``, ``key`` must not be NULL.
    """
    if bucket is not None:
        return _bucketed_previous(df, key, order, columns, descending, prefix, bucket)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key).asc_nulls_first()] + [
        F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in order
    ]
    numbered = stage(
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "sequence",
    )
    # One row per non-empty partition: where it starts and where the previous one ends.
    bounds = numbered.groupBy("_part").agg(F.min("_pos").alias("_first"), F.max("_pos").alias("_last"))
    bounds = bounds.withColumn("_before", F.lag("_last").over(Window.orderBy("_part"))).drop("_last")
    located = numbered.join(F.broadcast(bounds), "_part")
    prev_pos = F.when(F.col("_pos") == F.col("_first"), F.col("_before")).otherwise(F.col("_pos") - 1)
    current = located.withColumn("_prev_pos", prev_pos).drop("_first", "_before", "_part")
    earlier = numbered.select(
        F.col("_pos").alias("_p_pos"), F.col(key).alias("_p_key"), *[F.col(c).alias(f"_p_{c}") for c in columns]
    )
    joined = current.join(earlier, F.col("_prev_pos") == F.col("_p_pos"), "left")
    same = F.col("_p_pos").isNotNull() & F.col("_p_key").eqNullSafe(F.col(key))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same, F.col(f"_p_{c}")).alias(f"{prefix}{c}") for c in columns],
        same.alias(f"{prefix}exists"),
    )


def _bucketed_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    descending: bool,
    prefix: str,
    bucket: Column,
) -> DataFrame:
    # The input is read twice below (the windowed pass and the per-bucket last rows), so
    # it is staged once rather than recomputed from its sources for each read.
    rows = stage(df.withColumn("_b", bucket), "sequence_input")
    direction = (lambda c: F.col(c).desc_nulls_last()) if descending else (lambda c: F.col(c).asc_nulls_last())
    within = Window.partitionBy(key, "_b").orderBy(*[direction(c) for c in order])
    local = rows.select(
        "*", *[F.lag(c).over(within).alias(f"_l_{c}") for c in columns], F.row_number().over(within).alias("_rn")
    )
    # Last row of each (key, bucket): combined map-side, one row per bucket is shuffled.
    pick = F.min_by if descending else F.max_by
    last = rows.groupBy(key, "_b").agg(pick(F.struct(*columns), F.struct(*order)).alias("_last"))
    across = Window.partitionBy(key).orderBy(F.col("_b").desc() if descending else F.col("_b").asc())
    before = last.select(key, "_b", F.lag("_last").over(across).alias("_pb"))
    joined = local.join(before, [key, "_b"], "left")
    inside = F.col("_rn") > 1
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(inside, F.col(f"_l_{c}")).otherwise(F.col("_pb")[c]).alias(f"{prefix}{c}") for c in columns],
        (inside | F.col("_pb").isNotNull()).alias(f"{prefix}exists"),
    )
