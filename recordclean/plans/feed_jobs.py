"""Jobs over arriving CSV files held in the ``feed_files`` table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordclean.operators.validate import clean_accepted, quarantine_rows, split_valid
from recordclean.plans.jobs import DEFAULT_RUN_TS
from recordclean.plans.pipeline import DEFAULT_AS_OF, clean_employees
from recordclean.sources import feeds
from recordclean.sources import io


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of arriving CSV files (one body per row)."""
    return io.read_table(spark, data_dir, "feed_files")


def csv_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data record of every arriving CSV file as fifteen string columns."""
    return feeds.ingest(feed_files(spark, data_dir))


def feed_redelivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files delivered more than once with the same name and body."""
    return feeds.redeliveries(feed_files(spark, data_dir))


def feed_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check of every file; files that fail it are appended to a quarantine table."""
    files = feed_files(spark, data_dir)
    feeds.quarantine_bad_headers(files, f"{io.new_work_dir(spark, 'feed_header_validation')}/quarantined_files")
    return feeds.check_headers(files)


def malformed_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV records whose field count differs from their file's header."""
    return feeds.malformed(feed_files(spark, data_dir))


def load_feed(
    spark: SparkSession,
    files: DataFrame,
    clean_path: str,
    rejects_path: str,
    state_path: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> None:
    """Clean every first delivery, replace the clean table and quarantine new files' rejects.

    Survivors are ordered by arrival (received_at, file_id, line). The rejects of files not yet
    recorded in ``state_path`` are appended, and then the files are recorded with the name of
    this load. Rejects of a load that stopped in between don't count (see
    :func:`read_feed_rejects`); the next one adds them anew, whatever files came since.
    """
    io.checkpoint_root(spark)
    load = uuid.uuid4().hex
    first = feeds.first_deliveries(files)
    arrivals = first.select("file_id", "received_at")
    rows = feeds.ingest(first).join(arrivals, "file_id")
    result = clean_employees(rows, as_of, order_by=("received_at", "file_id", "line"), keep=("file_id",))
    flagged = result.flagged.checkpoint(eager=True)
    accepted, rejected = split_valid(flagged)
    io.write_snapshot(clean_accepted(accepted, as_of), clean_path)
    done = recorded_files(spark, state_path).select("file_id")
    new_files = first.select("file_id").join(done, "file_id", "left_anti").checkpoint(eager=True)
    if new_files.isEmpty():
        return
    new_rejects = quarantine_rows(rejected.join(new_files, "file_id", "left_semi"), keep=("file_id",))
    io.append_rejects(new_rejects.withColumn("load", F.lit(load)), rejects_path, run_ts)
    io.append_rows(new_files.withColumn("load", F.lit(load)), state_path)


def recorded_files(spark: SparkSession, state_path: str) -> DataFrame:
    """``file_id`` and ``load`` of the files that finished loads have taken in."""
    return io.read_if_there(spark, state_path, "file_id bigint, load string")


def read_feed_rejects(spark: SparkSession, rejects_path: str, state_path: str) -> DataFrame:
    """The quarantined records of all files that finished loads have taken in, each once."""
    return spark.read.parquet(rejects_path).join(recorded_files(spark, state_path), ["file_id", "load"], "left_semi").drop("load")


def csv_feed_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    work = io.new_work_dir(spark, "csv_feed_clean_load")
    load_feed(spark, feed_files(spark, data_dir), f"{work}/employees_clean", f"{work}/employees_rejected", f"{work}/_loaded_files")
    return io.read_snapshot(spark, f"{work}/employees_clean")
