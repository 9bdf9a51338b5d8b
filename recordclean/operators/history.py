"""Version history of employees across extracts, and merges into an existing target.

Consecutive versions are paired per (employee, extract day) with a fix-up for each day's
first version (see ``sequence``), so even an id that carries a large share of all
versions is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordclean.functions.columns import as_timestamp_literal, parse_id
from recordclean.operators.dedupe import dedupe_by_key
from recordclean.operators.sequence import with_previous
from recordclean.schemas import AUDIT_COLUMNS, CLEAN_COLUMNS, EXTRACT_ORDER


def extract_day() -> Column:
    """Day of the extract: never decreases along an employee's extract order, so it can
    split an employee's versions into buckets for pairing consecutive versions."""
    return F.to_date("extracted_at")


def _same(a: str, b: str, columns: Sequence[str]) -> Column:
    """Null-safe equality of the named columns between two aliased frames."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def type2_history(versions: DataFrame, tracked: Sequence[str] = ("department", "salary", "manager_id", "status")) -> DataFrame:
    """Periods of unchanged tracked attributes per employee (slowly changing dimension, type 2).

    A version opens a period when it is an employee's first or differs (NULL equal to
    NULL) from the one before; a period ends where the employee's next period starts.
    """
    cur = F.struct(*[F.col(c) for c in tracked])
    prev = F.struct(*[F.col(f"prev_{c}").alias(c) for c in tracked])
    paired = with_previous(versions, "employee_id", EXTRACT_ORDER, list(tracked), bucket=extract_day())
    starts = paired.filter(~F.col("prev_exists") | ~prev.eqNullSafe(cur)).select(
        "employee_id", *EXTRACT_ORDER, *tracked
    )
    linked = with_previous(
        starts, "employee_id", EXTRACT_ORDER, ["extracted_at"], descending=True, prefix="next_", bucket=extract_day()
    )
    return linked.select(
        "employee_id",
        F.col("extracted_at").alias("valid_from"),
        F.col("next_extracted_at").alias("valid_to"),
        (~F.col("next_exists")).alias("is_current"),
        *tracked,
    )


def headcount_over_time(history: DataFrame) -> DataFrame:
    """Employees per department after each extract day, from type-2 periods.

    Each period adds one to its department on the day it opens and removes one on the
    day it closes; a running sum of these daily deltas per department gives the count
    after every day with a change, without expanding periods into days.
    """
    opens = history.select("department", F.to_date("valid_from").alias("day"), F.lit(1).alias("d"))
    closes = history.filter(F.col("valid_to").isNotNull()).select(
        "department", F.to_date("valid_to").alias("day"), F.lit(-1).alias("d")
    )
    daily = opens.unionByName(closes).groupBy("department", "day").agg(F.sum("d").alias("delta"))
    running = Window.partitionBy("department").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("department", "day", F.sum("delta").over(running).cast("bigint").alias("headcount"))


def salary_changes(versions: DataFrame) -> DataFrame:
    """Each change of salary between consecutive versions that carry a salary."""
    with_salary = versions.filter(F.col("salary").isNotNull())
    paired = with_previous(with_salary, "employee_id", EXTRACT_ORDER, ["salary"], bucket=extract_day())
    old, new = F.col("prev_salary"), F.col("salary")
    pct = (new.cast("double") - old.cast("double")) / old.cast("double") * 100
    return paired.filter(F.col("prev_exists") & (old != new)).select(
        "employee_id",
        F.col("extracted_at").alias("changed_at"),
        old.alias("old_salary"),
        new.alias("new_salary"),
        pct.alias("change_pct"),
    )


def manager_changes(versions: DataFrame) -> DataFrame:
    """Each change of manager between consecutive versions of an employee (NULL is a value)."""
    paired = with_previous(versions, "employee_id", EXTRACT_ORDER, ["manager_id"], bucket=extract_day())
    moved = paired.filter(F.col("prev_exists") & ~F.col("prev_manager_id").eqNullSafe(F.col("manager_id")))
    return moved.select(
        "employee_id",
        F.col("extracted_at").alias("changed_at"),
        F.col("prev_manager_id").alias("old_manager_id"),
        F.col("manager_id").alias("new_manager_id"),
    )


def status_transitions(versions: DataFrame) -> DataFrame:
    """Counts of moves between statuses across consecutive versions (NULL is a status)."""
    paired = with_previous(versions, "employee_id", EXTRACT_ORDER, ["status"], bucket=extract_day())
    moved = paired.filter(F.col("prev_exists") & ~F.col("prev_status").eqNullSafe(F.col("status")))
    return moved.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def out_of_order_rows(raw: DataFrame) -> DataFrame:
    """Rows that arrived after a later-extracted row of the same raw id.

    Rows are first reduced to one per (id, extract time) with the earliest arrival, so
    the per-id ordering only sees distinct extract times; the least arrival among
    strictly newer extracts is a running minimum over them, joined back to the rows.
    """
    lines = raw.filter(F.col("employee_id").isNotNull()).dropDuplicates(["src_file", "src_line"])
    per_time = lines.groupBy("employee_id", "extracted_at").agg(F.min("received_at").alias("_arrived"))
    newer = Window.partitionBy("employee_id").orderBy(F.col("extracted_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bound = per_time.select("employee_id", "extracted_at", F.min("_arrived").over(newer).alias("_newer_arrival"))
    marked = lines.join(bound, ["employee_id", "extracted_at"])
    delay = F.timestamp_diff("MICROSECOND", F.col("extracted_at"), F.col("received_at")) / 3.6e9
    return marked.filter(F.col("_newer_arrival") < F.col("received_at")).select(
        "employee_id", "src_file", "src_line", "extracted_at", "received_at", delay.alias("delay_hours")
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """The latest version of every employee id, with the twenty clean columns."""
    return dedupe_by_key(versions, ["employee_id"], EXTRACT_ORDER, descending=True).select(*CLEAN_COLUMNS)


def first_new_rows(clean_with_order: DataFrame) -> DataFrame:
    """One new clean row per non-NULL id: the one from the earliest raw row."""
    return dedupe_by_key(clean_with_order.filter(F.col("employee_id").isNotNull()), ["employee_id"], EXTRACT_ORDER).select(
        *CLEAN_COLUMNS
    )


def upsert(target: DataFrame, new_rows: DataFrame, run_ts: dt.datetime | str, key: str = "employee_id") -> DataFrame:
    """Merge ``new_rows`` (one per key) into ``target`` by key.

    Matched target rows take the new values, keep ``created_at`` and move ``updated_at``
    to ``run_ts`` only when a value changed; unmatched new keys are inserted with both
    audit columns at ``run_ts``; other target rows (including NULL keys and repeats)
    are kept as they are.
    """
    ts = as_timestamp_literal(run_ts)
    # Rows without a key can never match; they bypass the join so they do not pile up
    # in the single shuffle partition of the NULL key.
    keyless = target.filter(F.col(key).isNull()).select(*CLEAN_COLUMNS, *AUDIT_COLUMNS)
    t = target.filter(F.col(key).isNotNull()).alias("t")
    n = new_rows.alias("n")
    # One full outer join gives matched rows (updated in place), target-only rows (kept)
    # and new-only rows (inserted).
    joined = t.join(n, F.col(f"t.{key}") == F.col(f"n.{key}"), "full_outer")
    in_target = F.col(f"t.{key}").isNotNull()
    in_new = F.col(f"n.{key}").isNotNull()
    changed = ~_same("t", "n", CLEAN_COLUMNS)
    merged = joined.select(
        *[F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in CLEAN_COLUMNS],
        F.when(in_target, F.col("t.created_at")).otherwise(ts).alias("created_at"),
        F.when(in_target & in_new & changed, ts).when(in_target, F.col("t.updated_at")).otherwise(ts).alias("updated_at"),
    )
    return merged.unionByName(keyless)


def change_log(target: DataFrame, new_rows: DataFrame, key: str = "employee_id") -> DataFrame:
    """Classify every id as inserted, updated, unchanged or missing, with the changed columns."""
    old = dedupe_by_key(target.filter(F.col(key).isNotNull()), [key], ("updated_at", "created_at")).alias("o")
    new = new_rows.alias("n")
    joined = old.join(new, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in CLEAN_COLUMNS])
    )
    in_old = F.col(f"o.{key}").isNotNull()
    in_new = F.col(f"n.{key}").isNotNull()
    change = (
        F.when(~in_old, F.lit("inserted"))
        .when(~in_new, F.lit("missing"))
        .when(F.size(diffs) > 0, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    both = in_old & in_new
    return joined.select(
        F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key),
        change.alias("change"),
        F.when(both, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def departed(target: DataFrame, raw: DataFrame, key: str = "employee_id") -> DataFrame:
    """Target ids found on no raw row, with their row count and latest department and status."""
    raw_ids = raw.select(parse_id(key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    gone = target.filter(F.col(key).isNotNull()).join(raw_ids, key, "left_anti")
    latest = F.max_by(F.struct("department", "status"), "updated_at")
    return gone.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), latest.alias("_l")).select(
        key, "rows", "_l.department", "_l.status"
    )


def audit_stamp(df: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    ts = as_timestamp_literal(run_ts)
    return df.withColumns({c: ts for c in AUDIT_COLUMNS})
