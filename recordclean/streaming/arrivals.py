"""Streaming counts over arriving extract rows: outcomes per day, hourly volume, late data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordclean.operators.validate import flag_rows


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def outcome_counts(raw_stream: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Running count of rows per arrival day and outcome (first failing rule or accepted)."""
    outcome = F.coalesce(F.col("_reject_reason"), F.lit("accepted"))
    return (
        flag_rows(raw_stream, as_of)
        .groupBy(F.to_date("received_at").alias("day"), outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def start_outcome_counts(
    raw_stream: DataFrame, result_path: str, checkpoint: str, as_of: dt.date | str, available_now: bool = True
) -> StreamingQuery:
    """Keep the outcome counts in the state store; each micro-batch publishes the full table.

    Every batch writes its own ``batch_id`` partition (rewritten only when that batch is
    replayed after a restart); :func:`latest_outcome_counts` reads the newest one.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(result_path)
        )

    writer = outcome_counts(raw_stream, as_of).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(publish), available_now).start()


def latest_outcome_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The outcome counts as published by the newest micro-batch."""
    published = spark.read.parquet(result_path)
    newest = published.agg(F.max("batch_id")).scalar()
    return published.filter(F.col("batch_id") == newest).drop("batch_id")


def start_hourly_arrivals(raw_stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log, per micro-batch, hourly row counts and the distinct files and ids seen per hour.

    Each batch's partials go to a partition named by its batch id, replaced on replay,
    so a restart never counts a batch twice; distinct counts are resolved when read.
    """

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("received_at", "1 hour").start.alias("window_start")
        parts = batch.select(hour, "src_file", "employee_id")
        rows = parts.groupBy("window_start").agg(F.count(F.lit(1)).alias("n")).select(
            "window_start", F.lit("row").alias("kind"), F.lit(None).cast("string").alias("value"), "n"
        )
        files = parts.select("window_start", F.lit("file").alias("kind"), F.col("src_file").alias("value"), F.lit(0).cast("bigint").alias("n")).distinct()
        ids = (
            parts.filter(F.col("employee_id").isNotNull())
            .select("window_start", F.lit("id").alias("kind"), F.col("employee_id").alias("value"), F.lit(0).cast("bigint").alias("n"))
            .distinct()
        )
        out = rows.unionByName(files).unionByName(ids).withColumn("batch_id", F.lit(batch_id))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_path)

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(log_batch)
    return _trigger(writer, available_now).start()


def hourly_arrivals(spark: SparkSession, log_path: str) -> DataFrame:
    """Rows, distinct files and distinct ids per arrival hour from the batch log."""
    log = spark.read.parquet(log_path)
    agg = log.groupBy("window_start").agg(
        F.sum(F.when(F.col("kind") == "row", F.col("n"))).cast("bigint").alias("rows"),
        F.count_distinct(F.when(F.col("kind") == "file", F.col("value"))).alias("files"),
        F.count_distinct(F.when(F.col("kind") == "id", F.col("value"))).alias("ids"),
    )
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return agg.select("window_start", end.alias("window_end"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "files", "ids")


def start_extract_day_counts(
    raw_stream: DataFrame,
    result_path: str,
    checkpoint: str,
    lateness: str = "3 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Rows per extract day in event-time windows; rows older than the watermark are dropped.

    The watermark trails the latest ``extracted_at`` seen by ``lateness``; a day's count
    is final and appended once the watermark passes the day's end, and a file extracted
    before the watermark that arrives later is not counted. Watermarks need an instant,
    so days follow the session time zone (UTC in practice).
    """
    counts = (
        raw_stream.withColumn("_event_time", F.col("extracted_at").cast("timestamp"))
        .withWatermark("_event_time", lateness)
        .groupBy(F.window("_event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "rows",
        )
    )
    writer = counts.writeStream.format("parquet").option("path", result_path).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start()
