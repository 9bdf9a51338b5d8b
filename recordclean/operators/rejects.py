"""Work on the quarantine table: unpack, collapse reruns, trend and replay records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordclean.operators.validate import flag_rows
from recordclean.schemas import RAW_COLUMNS

# Shape of a quarantined raw record: the fifteen raw fields, then the four flags.
RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [
        T.StructField("_email_valid", T.BooleanType()),
        T.StructField("_hire_future", T.BooleanType()),
        T.StructField("_missing_required", T.BooleanType()),
        T.StructField("_reject_reason", T.StringType()),
    ]
)


def unpack_records(rejects: DataFrame) -> DataFrame:
    """The JSON record of each quarantine row as typed columns, plus ``rejected_at``."""
    parsed = F.from_json("raw_data", RECORD_SCHEMA, {"mode": "PERMISSIVE"})
    return rejects.select(parsed.alias("_r"), "rejected_at").select("_r.*", "rejected_at")


def collapse_reruns(rejects: DataFrame) -> DataFrame:
    """One row per quarantined record appended by several runs, with first and last run time."""
    return rejects.groupBy("raw_employee_id", "rejection_reason", "raw_data").agg(
        F.min("rejected_at").alias("first_rejected_at"),
        F.max("rejected_at").alias("last_rejected_at"),
        F.count(F.lit(1)).alias("runs"),
    )


def reason_trend(rejects: DataFrame) -> DataFrame:
    """Daily rows and distinct records per reason, with the reason's share of the day."""
    daily = rejects.groupBy(F.to_date("rejected_at").alias("day"), "rejection_reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("raw_data").alias("distinct_records")
    )
    return daily.withColumn("share", F.col("rows").cast("double") / F.sum("rows").over(Window.partitionBy("day")))


def replay(rejects: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Re-check each distinct quarantined record under the rules at ``as_of``.

    Returns one row per record with the id inside it, its original reason (the least of its
    earliest rejection), the reason today and whether it is released, followed by the time
    of the earliest rejection and the raw fields, for the cleaning job.
    """
    first = rejects.groupBy("raw_data").agg(F.min(F.struct("rejected_at", "rejection_reason")).alias("_first"))
    record = F.from_json("raw_data", RECORD_SCHEMA)
    fields = first.select("raw_data", "_first", record.alias("_r")).select(
        "raw_data", "_first", *[F.col(f"_r.{c}").alias(c) for c in RAW_COLUMNS]
    )
    checked = flag_rows(fields, as_of)
    return checked.select(
        F.col("employee_id").alias("raw_employee_id"),
        "raw_data",
        F.col("_first.rejection_reason").alias("old_reason"),
        F.col("_reject_reason").alias("new_reason"),
        F.col("_reject_reason").isNull().alias("released"),
        F.col("_first.rejected_at").alias("first_rejected_at"),
        *RAW_COLUMNS,
    )


def released_records(replayed: DataFrame) -> DataFrame:
    """Raw fields of released records and their order, ready for the cleaning job."""
    return replayed.filter("released").select(*RAW_COLUMNS, "first_rejected_at", "raw_data")
