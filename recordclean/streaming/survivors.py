"""Streaming dedupe: keep the first-extracted raw row per id as extracts arrive.

Rows may arrive out of extract order (a file can be weeks late), so the survivor of an
id can change when an earlier-extracted row shows up. Each micro-batch keeps its least row
per raw id under extract order and writes it to a log of events, one partition per batch id,
replaced on replay, so a restart never duplicates them. The stream holds no rows between
batches: its memory does not grow with the number of ids, and a hot id (such as the NULL
id) costs one row per task.

From the event log the current survivors are the least event per id; cleaning them
gives exactly the batch job's clean table, quarantine and department headcount.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordclean.operators.dedupe import dedupe_by_key
from recordclean.operators.validate import clean_accepted, flag_rows, quarantine_rows, split_valid
from recordclean.schemas import EXTRACT_ORDER, PROVENANCE_COLUMNS, RAW_COLUMNS
from recordclean.sources.io import stage, write_snapshot


def raw_key() -> F.Column:
    """A non-NULL grouping key per raw id text: NULL ids share one key of their own."""
    return F.when(F.col("employee_id").isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.col("employee_id")))


def first_arrivals(raw: DataFrame) -> DataFrame:
    """The first row per raw id under extract order, with the id's key as ``_key``."""
    return dedupe_by_key(raw.select(raw_key().alias("_key"), *RAW_COLUMNS, *PROVENANCE_COLUMNS), ["_key"], EXTRACT_ORDER)


def start_survivor_stream(
    raw_stream: DataFrame,
    events_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Write each micro-batch's first row per id to the event log at ``events_path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            first_arrivals(batch)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(events_path)
        )

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def survivors(spark: SparkSession, events_path: str) -> DataFrame:
    """The current survivor per raw id: its least event under extract order."""
    events = spark.read.parquet(events_path)
    return dedupe_by_key(events, ["_key"], EXTRACT_ORDER).select(*RAW_COLUMNS, *PROVENANCE_COLUMNS)


def clean_from_events(spark: SparkSession, events_path: str, as_of: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """The clean table and quarantine of the current survivors."""
    accepted, rejected = split_valid(flag_rows(survivors(spark, events_path), as_of))
    return clean_accepted(accepted, as_of), quarantine_rows(rejected)


def publish_tables(spark: SparkSession, events_path: str, clean_path: str, rejects_path: str, as_of: dt.date | str) -> None:
    """Replace the clean table and the quarantine by those of the current survivors.

    A late row may turn a rejected survivor into an accepted one or the reverse, so both are
    written anew from the same events.
    """
    flagged = stage(flag_rows(survivors(spark, events_path), as_of), "stream-survivors")
    accepted, rejected = split_valid(flagged)
    write_snapshot(clean_accepted(accepted, as_of), clean_path)
    write_snapshot(quarantine_rows(rejected), rejects_path)


def headcount_from_events(spark: SparkSession, events_path: str, as_of: dt.date | str) -> DataFrame:
    """Current clean headcount per department, corrected whenever a late row changed a survivor."""
    clean, _ = clean_from_events(spark, events_path, as_of)
    return clean.groupBy("department").agg(F.count(F.lit(1)).alias("rows"))
