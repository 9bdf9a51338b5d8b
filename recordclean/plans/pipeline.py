"""The cleaning job as one composable plan: dedupe, flag, split, clean and quarantine."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordclean.functions.columns import as_date_literal, as_timestamp_literal, parse_id
from recordclean.functions.rules import Rule
from recordclean.operators.constraints import violation_summary
from recordclean.operators.dedupe import dedupe_by_key, drop_repeated_lines, first_rows_with_counts
from recordclean.operators.validate import clean_accepted, flag_rows, quarantine_rows, split_valid
from recordclean.schemas import EXTRACT_ORDER, REASON_EMAIL, REASON_FUTURE, REASON_MISSING, REASONS
from recordclean.sources.io import append_rejects, append_rows, read_raw_csv, stage, write_snapshot

DEFAULT_AS_OF = dt.date(2027, 1, 1)


@dataclass
class CleanResult:
    """Lazily built outputs of one cleaning run over the same deduplicated input."""

    deduplicated: DataFrame
    flagged: DataFrame
    accepted: DataFrame
    rejected_flagged: DataFrame
    clean: DataFrame
    rejected: DataFrame


def clean_employees(
    raw: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    order_by: Sequence[str] = EXTRACT_ORDER,
    key: str = "employee_id",
    extra_rules: Sequence[Rule] = (),
    keep: Sequence[str] = (),
) -> CleanResult:
    """Run the cleaning rules over raw employee rows.

    One raw row survives per raw ``key`` text (all NULL keys count as one), the least
    under ``order_by``; survivors are flagged, accepted rows are cleaned into the typed
    table and rejected rows become quarantine records. The only shuffle is the dedupe.
    """
    deduplicated = dedupe_by_key(raw, [key], order_by)
    flagged = flag_rows(deduplicated, as_of, extra_rules)
    accepted, rejected_flagged = split_valid(flagged)
    return CleanResult(
        deduplicated=deduplicated,
        flagged=flagged,
        accepted=accepted,
        rejected_flagged=rejected_flagged,
        clean=clean_accepted(accepted, as_of, keep),
        rejected=quarantine_rows(rejected_flagged),
    )


def accepted_versions(
    raw: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    keep: Sequence[str] = EXTRACT_ORDER,
) -> DataFrame:
    """Every accepted raw version of every employee, cleaned, without the id dedupe.

    Lines delivered twice count once, rows need an integer id, and each version keeps
    its extract order columns so histories can be ordered.
    """
    lines = drop_repeated_lines(raw)
    accepted, _ = split_valid(flag_rows(lines, as_of))
    accepted = accepted.filter(parse_id("employee_id").isNotNull())
    return clean_accepted(accepted, as_of, keep=keep)


def stage_counts(raw: DataFrame, flagged: DataFrame) -> DataFrame:
    """Row counts per stage: raw, deduplicated, accepted, rejected and rejected per reason."""
    raw_count = raw.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw").alias("stage"), "rows")
    totals = flagged.agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col("_reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("_reject_reason").isNotNull()).alias("rejected"),
    )
    stacked = totals.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(name).alias("stage"), F.col(name).alias("rows")) for name in ("deduplicated", "accepted", "rejected")]
            )
        )
    )
    by_reason = (
        flagged.filter(F.col("_reject_reason").isNotNull())
        .groupBy("_reject_reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.concat(F.lit("rejected: "), F.col("_reject_reason")).alias("stage"), "rows")
    )
    return raw_count.unionByName(stacked).unionByName(by_reason)


@dataclass
class LoadReport:
    """Row counts of one load, and how many keys or rows of its clean table break each constraint."""

    raw: int
    deduplicated: int
    accepted: int
    rejected: int
    rejected_by_reason: dict[str, int]
    violations: dict[str, int]


def run_load(
    raw: DataFrame,
    clean_path: str,
    rejects_path: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    run_ts: dt.datetime | str = dt.datetime(2027, 1, 1, 2, 0, 0),
    order_by: Sequence[str] = EXTRACT_ORDER,
    log_path: str | None = None,
) -> LoadReport:
    """The batch job: clean ``raw``, replace the clean table, append the rejects, log the run.

    The flagged survivors are staged once as Parquet under the shared checkpoint folder,
    so the two writes read them instead of repeating the dedupe shuffle, and a lost
    executor only costs a re-read. Row counts come from two narrow columns of the staged
    survivors, each of which knows how many raw rows it stands for, so the input is read once. Constraint violations are counted before the clean table is
    written, and reported, not enforced: the target keeps every clean row.

    Both writes are Parquet: the clean table gets a new version (see ``read_snapshot``) and the
    rejects are appended with ``rejected_at`` (a rerun appends them again). With ``log_path``,
    a finished run appends one row to that table.
    """
    survivors = first_rows_with_counts(raw, ["employee_id"], order_by)
    flagged = stage(flag_rows(survivors, as_of), "flagged")
    reason = F.col("_reject_reason")
    by_reason = [F.count(F.when(reason == r, 1)).alias(r) for r in REASONS]
    counts = flagged.agg(F.sum("_copies").alias("raw"), F.count(F.lit(1)).alias("deduplicated"), F.count(reason).alias("rejected"), *by_reason).first()
    accepted, rejected_flagged = split_valid(flagged)
    clean = clean_accepted(accepted, as_of)
    violations = {row["check"]: row["violations"] for row in violation_summary(clean).collect()}
    write_snapshot(clean, clean_path)
    append_rejects(quarantine_rows(rejected_flagged), rejects_path, run_ts)
    found = {name: n or 0 for name, n in counts.asDict().items()}
    report = LoadReport(
        raw=found["raw"],
        deduplicated=found["deduplicated"],
        accepted=found["deduplicated"] - found["rejected"],
        rejected=found["rejected"],
        rejected_by_reason={r: found[r] for r in REASONS},
        violations=violations,
    )
    if log_path:
        append_rows(log_row(raw.sparkSession, report, as_of, run_ts), log_path)
    return report


def log_row(spark: SparkSession, report: LoadReport, as_of: dt.date | str, run_ts: dt.datetime | str) -> DataFrame:
    """One row of the run log."""
    counts = {
        "raw_rows": report.raw,
        "deduplicated": report.deduplicated,
        "accepted": report.accepted,
        "rejected": report.rejected,
        "missing_required": report.rejected_by_reason[REASON_MISSING],
        "invalid_email": report.rejected_by_reason[REASON_EMAIL],
        "future_hire_date": report.rejected_by_reason[REASON_FUTURE],
        "key_violations": report.violations["primary_key"],
        "email_violations": report.violations["unique"],
        "null_violations": report.violations["not_null"],
        "length_violations": report.violations["max_length"],
    }
    return spark.range(1).select(
        as_timestamp_literal(run_ts).alias("run_ts"),
        as_date_literal(as_of).alias("as_of"),
        *[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()],
    )


def load_csv_extracts(spark: SparkSession, path: str | Sequence[str], clean_path: str, rejects_path: str, **options) -> LoadReport:
    """:func:`run_load` from header CSV files: the first record of an id in file order survives.

    Files are ordered by path and records by their place in the file, so it does not matter
    how records are spread over files, or files over tasks, as long as that order stays.
    """
    raw = read_raw_csv(spark, path, keep_file_order=True)
    return run_load(raw, clean_path, rejects_path, order_by=("src_file", "file_order"), **options)
