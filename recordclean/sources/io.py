"""Reading extracts and writing the clean and quarantine tables.

Sinks are plain Parquet (or CSV) folders; the JDBC writers keep the same semantics for
a relational target. Paths always come from the caller.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordclean.functions.columns import as_timestamp_literal
from recordclean.operators.reports import dept_summary, salary_band_summary
from recordclean.schemas import CLEAN_SCHEMA, RAW_SCHEMA

# Reader settings of the cleaning job: header line, every field a string, quoted fields
# may span lines and escape quotes by doubling them.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "recursiveFileLookup": "true",
}

# Writer settings that read back to the same rows: quoted where needed, quotes doubled,
# blanks kept, NULL as an empty field, ISO dates.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = RAW_SCHEMA,
    keep_file_order: bool = False,
) -> DataFrame:
    """Read header CSV extracts with every column as a string.

    With the default fixed schema, columns are taken by position; short records are
    padded with NULL and extra fields dropped. Empty and ``""`` fields are NULL.

    Files in folders below ``path`` are read too.

    ``keep_file_order`` adds ``src_file``, the file's path, and ``file_order`` so "the first row
    of a key" can mean the first in the file: with quoted line breaks allowed each file is read
    by one task, in order, so the id Spark assigns at the scan increases along the file, however
    files are grouped into tasks.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if keep_file_order:
        # Paths come percent-encoded, which would order them differently.
        path_text = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        df = df.select("*", path_text.alias("src_file"), F.monotonically_increasing_id().alias("file_order"))
    return df


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Numbers of the versions under ``path``, and whether each was written to its end."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = [e.getPath() for e in fs.listStatus(folder)] if fs.exists(folder) else []
    found = {e: re.fullmatch(r"version-(\d+)", e.getName()) for e in entries}
    return {int(m[1]): fs.exists(jvm.org.apache.hadoop.fs.Path(e, "_SUCCESS")) for e, m in found.items() if m}


def _version_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/version-{number:06d}"


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``, which may read that table itself.

    Each call writes a folder of its own, which becomes current when Spark marks it as
    complete. Until then, and after a failed write, :func:`read_snapshot` gives the version
    before. Older versions stay on disk; delete them when nobody reads them any more.
    """
    df.write.parquet(_version_path(path, max(_versions(df.sparkSession, path), default=0) + 1))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table, or plain Parquet files if it has no version yet."""
    complete = [number for number, done in _versions(spark, path).items() if done]
    return spark.read.parquet(_version_path(path, max(complete)) if complete else path)


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table that a first run doesn't find yet; then it has no rows."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``; a rerun appends the same rows again."""
    df.write.mode("append").parquet(path)


def append_rejects(rejected: DataFrame, path: str, run_ts: dt.datetime | str) -> None:
    """Append quarantine rows stamped with the run time as ``rejected_at``."""
    append_rows(rejected.withColumn("rejected_at", as_timestamp_literal(run_ts)), path)


def write_snapshot_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    batchsize: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Replace a relational table's rows, truncating instead of dropping it.

    Truncation keeps the target's keys, indexes and audit defaults, which a plain JDBC
    overwrite would drop along with the table.
    """
    writer = df.write.format("jdbc").options(url=url, dbtable=table, truncate="true", batchsize=str(batchsize), **properties)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.mode("overwrite").save()


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str], batchsize: int = 10000) -> None:
    """Append rows to a relational table."""
    df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batchsize), **properties).mode("append").save()


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV files to a new folder; they read back to the same rows with :func:`read_csv`."""
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files written by :func:`write_csv` with a known schema."""
    options = {**CSV_READ_OPTIONS, "nullValue": "", "dateFormat": "yyyy-MM-dd"}
    return spark.read.options(**options).schema(schema).csv(path)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: str = "department",
    sort_by: Sequence[str] = ("status", "salary_band", "hire_date"),
    max_records_per_file: int = 1_000_000,
) -> None:
    """Write Parquet to a new folder, partitioned by one column and sorted within files by others.

    A range repartition on the partition and sort columns spreads a hot partition value
    (one department may hold a quarter of the rows) over several writer tasks, and the
    sort gives tight row-group statistics, so filters on any of these columns skip data.
    Folders are named by the partition value behind a ``=``, which keeps an empty text apart
    from NULL; :func:`read_clustered` takes it off again.
    """
    keys = [partition_by, *sort_by]
    laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    keyed = laid_out.withColumn(f"{partition_by}_key", F.concat(F.lit("="), F.col(partition_by).cast("string"))).drop(partition_by)
    (
        keyed.write.option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(f"{partition_by}_key")
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str, schema: T.StructType = CLEAN_SCHEMA, partition_by: str = "department") -> DataFrame:
    """Read a table written by :func:`write_clustered` with its schema and column order.

    Filters on the partition column skip whole folders.
    """
    key = f"{partition_by}_key"
    stored = T.StructType([f for f in schema.fields if f.name != partition_by] + [T.StructField(key, T.StringType())])
    value = F.substring(key, 2, (1 << 31) - 1).cast(schema[partition_by].dataType).alias(partition_by)
    return spark.read.schema(stored).parquet(path).select(*[value if f == partition_by else f for f in schema.fieldNames()])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh folder of its own.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="recordclean-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/recordclean/{name}/{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and return it read back.

    Cuts the lineage like ``checkpoint()`` but stores columnar, compressed files that
    later stages scan with column pruning; a lost executor costs only a re-read.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def register_views(spark: SparkSession, clean: DataFrame, rejected: DataFrame) -> list[str]:
    """Expose the clean rows, rejects and their two summaries as temporary views."""
    clean.createOrReplaceTempView("employees_clean")
    rejected.createOrReplaceTempView("employees_rejected")
    dept_summary(spark.table("employees_clean")).createOrReplaceTempView("dept_summary")
    salary_band_summary(spark.table("employees_clean")).createOrReplaceTempView("salary_band_summary")
    return ["employees_clean", "employees_rejected", "dept_summary", "salary_band_summary"]


def view_row_counts(spark: SparkSession, views: Sequence[str]) -> DataFrame:
    """Row count of each named view, via SQL."""
    parts = [f"SELECT '{v}' AS view_name, COUNT(*) AS rows FROM {v}" for v in views]
    return spark.sql(" UNION ALL ".join(parts))


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
