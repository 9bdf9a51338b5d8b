"""Reproducible samples of rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: str, n: int, seed: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows per group, uniformly without replacement, reproducible by ``seed``.

    Each row gets a pseudo-random rank from a 64-bit hash of the seed and the row's
    content, so the draw does not depend on partitioning. Keeping the ``n`` least ranks
    per group is planned with a map-side group limit: every task forwards at most ``n``
    rows per group to the shuffle, so a group holding a third of the table costs no more
    than a small one.
    """
    columns = list(columns or df.columns)
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    w = Window.partitionBy(group).orderBy(F.col("_rank"), *[F.col(c).asc_nulls_first() for c in columns])
    ranked = df.withColumn("_rank", rank).withColumn("_n", F.row_number().over(w))
    return ranked.filter(F.col("_n") <= n).select(*columns)
