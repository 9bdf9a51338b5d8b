"""What became of every raw line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.operators.dedupe import dedupe_by_key, first_rows_with_counts
from recordclean.operators.validate import flag_rows
from recordclean.schemas import RAW_COLUMNS

ACCEPTED, DUPLICATE = "accepted", "Duplicate id"


def row_fate(raw: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per file line: accepted, rejected for a reason, or dropped as a duplicate id.

    ``copies`` counts how often the line was delivered. A dropped line names the line that was
    kept for its id, and ``lost_columns``, those whose raw value differs from the kept line's,
    in table order. The kept lines are joined by id, where Spark splits an id that holds many
    lines, such as the missing one.
    """
    compared = RAW_COLUMNS[1:]
    lines = first_rows_with_counts(raw, ["src_file", "src_line"], count_as="copies")
    kept = flag_rows(dedupe_by_key(raw, ["employee_id"]), as_of).select(
        F.col("employee_id").alias("kept_id"),
        F.col("src_file").alias("kept_file"),
        F.col("src_line").alias("kept_line"),
        F.coalesce("_reject_reason", F.lit(ACCEPTED)).alias("verdict"),
        F.struct(*compared).alias("kept"),
    )
    joined = lines.join(kept, F.col("employee_id").eqNullSafe(F.col("kept_id")))
    is_kept = (F.col("src_file") == F.col("kept_file")) & (F.col("src_line") == F.col("kept_line"))
    lost = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"kept.{c}")), F.lit(c)) for c in compared]))
    return joined.select(
        "src_file",
        "src_line",
        "employee_id",
        "copies",
        F.when(is_kept, F.col("verdict")).otherwise(F.lit(DUPLICATE)).alias("outcome"),
        *[F.when(~is_kept, value).alias(name) for name, value in (("kept_file", F.col("kept_file")), ("kept_line", F.col("kept_line")), ("lost_columns", lost))],
    )
