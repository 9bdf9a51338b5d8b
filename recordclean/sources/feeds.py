"""CSV files that arrive as rows of a table (one file body per row).

A pattern cuts each body into records: a double quote opens a quoted field, which may span
lines, only where a field begins; elsewhere it is an ordinary character. Records are parsed with Spark's CSV parser (``from_csv``) against a fixed all-string
schema, so columns are taken by position, short records are padded with NULL and extra
fields dropped. The bodies are shuffled once by file id, and line numbers reuse that
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordclean.operators.dedupe import dedupe_by_key
from recordclean.schemas import RAW_COLUMNS

EXPECTED_HEADER = list(RAW_COLUMNS)

# Parser settings of the cleaning job: quotes are escaped by doubling them.
FIELD_OPTIONS = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# One field: quoted up to a quote that is not doubled (or the end of the file) and on to the
# next comma, or plain. The loops never step back, so the length of a field doesn't matter.
_FIELD = r'(?:"(?:[^"]++|"")*+(?:"[^,\n]*+|\z)|[^,\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+(?:\n|\z)"


def strip_bom(body: Column) -> Column:
    return F.regexp_replace(body, "^﻿", "")


def header_line(body: Column) -> Column:
    """The body's first line without a byte-order mark or final carriage return."""
    return F.regexp_replace(F.substring_index(strip_bom(body), "\n", 1), "\r$", "")


def field_count(record: Column) -> Column:
    """Number of fields in one CSV record."""
    return F.regexp_count(F.concat(F.lit(","), record), F.lit(f",{_FIELD}"))


def content_key(body: str = "body") -> Column:
    """SHA-256 of a file body, standing in for the body when grouping identical files."""
    return F.sha2(F.col(body), 256)


def redeliveries(files: DataFrame) -> DataFrame:
    """Groups of files equal in name and body: the first delivery and the later copies."""
    first = F.min_by("file_id", F.struct("received_at", "file_id"))
    groups = files.groupBy("file_name", content_key().alias("_sha")).agg(
        first.alias("first_file_id"), F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("file_id")).alias("_ids")
    )
    return groups.filter(F.col("copies") >= 2).select(
        "file_name", "first_file_id", "copies", F.array_remove("_ids", F.col("first_file_id")).alias("later_ids")
    )


def first_deliveries(files: DataFrame) -> DataFrame:
    """Files without their redelivered copies (same name and body, received later)."""
    keyed = files.withColumn("_sha", content_key())
    return dedupe_by_key(keyed, ["file_name", "_sha"], ("received_at", "file_id")).drop("_sha")


def check_headers(files: DataFrame, expected: Sequence[str] = EXPECTED_HEADER) -> DataFrame:
    """Whether each file's header names equal the expected list, and how they differ."""
    names = F.split(header_line(F.col("body")), ",")
    want = F.array(*[F.lit(c) for c in expected])
    n = len(expected)
    problem = (
        F.when(names == want, F.lit(None).cast("string"))
        .when(F.transform(names, lambda x: F.lower(x)) == want, F.lit("case"))
        .when((F.size(names) > n) & (F.slice(names, 1, n) == want), F.lit("extra columns"))
        .otherwise(F.lit("other"))
    )
    return files.select("file_id", "file_name", (names == want).alias("header_ok"), problem.alias("problem"))


def quarantine_bad_headers(files: DataFrame, path: str, expected: Sequence[str] = EXPECTED_HEADER) -> DataFrame:
    """Append files whose header is not the expected one to a quarantine table at ``path``.

    Returns the accepted files (header exactly as expected), which later steps load.
    """
    checked = files.join(check_headers(files, expected).drop("file_name"), "file_id")
    checked.filter(~F.col("header_ok")).select("file_id", "file_name", "received_at", "problem", "body").write.mode(
        "append"
    ).parquet(path)
    return checked.filter("header_ok").drop("header_ok", "problem")


def records(files: DataFrame) -> DataFrame:
    """Every CSV record of every file: file id, start line, text, header flag and header width.

    Blank lines give no record. ``line`` is the 1-based physical line where the record
    starts (the header is line 1); a final carriage return is removed from each record.
    """
    before = Window.partitionBy("file_id").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    found = files.repartition("file_id").select(
        "file_id",
        field_count(header_line(F.col("body"))).alias("header_fields"),
        F.posexplode(F.regexp_extract_all(strip_bom(F.col("body")), F.lit(_RECORD), F.lit(0))).alias("_pos", "_raw"),
    )
    breaks = F.length("_raw") - F.length(F.replace("_raw", F.lit("\n"), F.lit("")))
    return found.select(
        "file_id",
        (F.coalesce(F.sum(breaks).over(before), F.lit(0)) + 1).cast("int").alias("line"),
        F.regexp_replace("_raw", r"\r?\n?\z", "").alias("record"),
        (F.col("_pos") == 0).alias("is_header"),
        "header_fields",
    ).filter(F.col("record") != "")


def parse_records(recs: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Data records split into string columns by position (NULL for empty fields)."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    parsed = F.from_csv(F.col("record"), schema, FIELD_OPTIONS)
    return recs.filter(~F.col("is_header")).select("file_id", "line", parsed.alias("_r")).select(
        "file_id", "line", *[F.col(f"_r.{c}").alias(c) for c in columns]
    )


def ingest(files: DataFrame) -> DataFrame:
    """Parse file bodies into one row per data record with the fifteen raw columns."""
    return parse_records(records(files))


def malformed(files: DataFrame) -> DataFrame:
    """Data records whose field count differs from their file's header field count."""
    recs = records(files).filter(~F.col("is_header"))
    counted = recs.select("file_id", "line", field_count(F.col("record")).alias("fields"), F.col("header_fields").alias("expected"))
    return counted.filter(F.col("fields") != F.col("expected"))
