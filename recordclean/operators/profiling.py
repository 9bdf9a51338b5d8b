"""Profiles of raw extracts: column statistics, spellings, parse audits and repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.functions import columns as C
from recordclean.functions.rules import is_valid_email
from recordclean.operators.reports import reject_reason_counts
from recordclean.schemas import PROVENANCE_COLUMNS, RAW_COLUMNS


def stack_columns(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per input row and column: the column's name and its text."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns])
    return df.select(F.inline(pairs))


def column_profile(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Rows, NULLs, blanks, distinct values, text lengths and non-ASCII values per column."""
    v = F.col("value")
    return stack_columns(raw, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(F.trim(v) == "").alias("blanks"),
        F.count_distinct(v).alias("distinct_values"),
        F.min(F.char_length(v)).alias("min_length"),
        F.max(F.char_length(v)).alias("max_length"),
        F.count_if(v.rlike(r"[^\x00-\x7F]")).alias("non_ascii"),
    )


def spelling_variants(raw: DataFrame, column: str = "department") -> DataFrame:
    """Spellings of a column that agree after trimming and lower-casing, with the usual one."""
    counts = (
        raw.filter(F.col(column).isNotNull())
        .groupBy(C.canonical_text(column).alias("canonical"), F.col(column).alias("variant"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("canonical").agg(
        F.sort_array(F.collect_list("variant")).alias("variants"),
        F.sum("n").alias("rows"),
        F.min_by("variant", F.struct(-F.col("n"), F.col("variant"))).alias("top_variant"),
    )


def salary_parse_audit(raw: DataFrame) -> DataFrame:
    """Every distinct salary text with its frequency, parsed amount and band."""
    counts = raw.groupBy(F.col("salary").alias("salary_text")).agg(F.count(F.lit(1)).alias("rows"))
    amount = C.parse_money("salary_text")
    return counts.select("salary_text", "rows", amount.alias("amount"), C.salary_band(amount).alias("band"))


def status_map(raw: DataFrame) -> DataFrame:
    """Every distinct status text, its normalised form and its frequency."""
    counts = raw.groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_status", C.normalize_status("raw_status").alias("normalised"), "rows")


def unparsable_dates(raw: DataFrame, columns: Sequence[str] = ("hire_date", "birth_date")) -> DataFrame:
    """Non-NULL date texts that are not strict ``yyyy-MM-dd`` calendar dates, with counts."""
    stacked = stack_columns(raw, columns)
    bad = stacked.filter(F.col("value").isNotNull() & C.parse_date("value").isNull())
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def id_reuse_conflicts(raw: DataFrame) -> DataFrame:
    """Raw ids carried by two or more different people (name and birth date).

    Persons and files are counted by two map-side combined aggregations joined on the
    id, so no per-id set of values is ever held in memory.
    """
    person = F.struct(
        F.lower(F.trim("first_name")).alias("f"), F.lower(F.trim("last_name")).alias("l"), F.col("birth_date").alias("b")
    )
    keyed = raw.filter(F.col("employee_id").isNotNull())
    persons = (
        keyed.groupBy("employee_id", person.alias("person"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("employee_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("persons"))
        .filter(F.col("persons") >= 2)
    )
    files = keyed.groupBy("employee_id", "src_file").agg(F.lit(1).alias("_one")).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("files")
    )
    return persons.join(files, "employee_id").select("employee_id", "rows", "persons", "files")


def exact_duplicates(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS + PROVENANCE_COLUMNS) -> DataFrame:
    """Groups of rows identical in every column (NULL equal to NULL), with their copies."""
    return (
        raw.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("src_file", "src_line", "employee_id", "copies")
    )


def file_scorecard(raw: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per extract file: rows, repeated lines, dedupe survivors and rejects per reason."""
    lines = raw.groupBy("src_file", "src_line").agg(F.count(F.lit(1)).alias("n"))
    per_file = lines.groupBy("src_file").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("_lines"))
    survivors = flagged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("survivors"),
        *reject_reason_counts(),
        F.count_if(F.col("_reject_reason").isNull()).alias("accepted"),
    )
    out = per_file.join(survivors, "src_file", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "src_file",
        "rows",
        (F.col("rows") - F.col("_lines")).alias("repeated"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("survivors", "missing", "invalid_email", "future", "accepted")],
    )


def quarantine_by_file(flagged: DataFrame) -> DataFrame:
    """Quarantined survivors per extract file and reason, with the file's share rejected."""
    per_reason = (
        flagged.filter(F.col("_reject_reason").isNotNull())
        .groupBy("src_file", F.col("_reject_reason").alias("rejection_reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    survivors = flagged.groupBy("src_file").agg(F.count(F.lit(1)).alias("_survivors"))
    return per_reason.join(survivors, "src_file").select(
        "src_file", "rejection_reason", "rows", (F.col("rows").cast("double") / F.col("_survivors")).alias("share")
    )


def email_validity(raw: DataFrame) -> DataFrame:
    """Each raw row's email and whether it matches the address pattern."""
    return raw.select("src_file", "src_line", "email", is_valid_email("email").alias("email_valid"))


def approx_distinct_by_domain(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct normalised addresses per domain from HyperLogLog++ sketches."""
    email = C.normalize_email("email")
    with_at = raw.select(email.alias("email")).filter(F.col("email").contains("@"))
    domain = F.substring_index(F.col("email"), "@", -1)
    return with_at.groupBy(domain.alias("domain")).agg(F.approx_count_distinct("email", rsd).alias("approx_emails"))


def heavy_hitters(raw: DataFrame, column: str = "manager_id", support: float = 0.01) -> DataFrame:
    """Values held by at least ``support`` of all rows, with their counts.

    Counts are combined map-side, so only one partial count per value and task is
    shuffled; the row total is an aggregate of the same scan.
    """
    counts = raw.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("approx_rows") >= total * F.lit(support))
