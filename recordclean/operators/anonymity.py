"""Release rows of people so that nobody stands out by what describes them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WITHHELD = "withheld"


def generalise(rows: DataFrame, described_by: Sequence[str], coarsen: Sequence[str], carry: Sequence[str], k: int = 5) -> DataFrame:
    """``described_by`` and ``carry`` of every row, coarsened until ``k`` rows look alike, and ``withheld``.

    Rows equal in all of ``described_by`` (NULL equals NULL) stay as they are if they are at
    least ``k``. The others lose the first column of ``coarsen`` and are grouped again among
    themselves, then the next, and so on. Rows still in a group smaller than ``k`` are marked
    as withheld.

    Rows are counted first and written out again at the end, so only one row per combination
    is grouped and regrouped, however many people share it.
    """
    groups = rows.groupBy(*described_by, *carry).agg(F.count(F.lit(1)).alias("_n")).withColumn("_open", F.lit(True))
    for hidden in [None, *coarsen]:
        if hidden is not None:
            groups = groups.withColumn(hidden, F.when(~F.col("_open"), F.col(hidden)))
        alike = F.sum("_n").over(Window.partitionBy("_open", *described_by))
        groups = groups.withColumn("_open", F.col("_open") & (alike < k))
    each = groups.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))))
    return each.select(*described_by, *carry, F.col("_open").alias(WITHHELD))
