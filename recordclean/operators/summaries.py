"""Small summaries per extract file, from which figures for any period are put together.

A summary holds sums, extremes and two mergeable sketches per file and department: one of the
distinct ids (HyperLogLog), one of the salaries' distribution (KLL). Summaries of any set of
files add up to those of all their rows, so a period never reads rows again, and a new file
only adds its own.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordclean.operators.validate import clean_accepted, flag_rows, split_valid
from recordclean.schemas import EXTRACT_ORDER, RAW_COLUMNS
from recordclean.sources.io import read_if_there

#: 2 ** 14 registers: the standard error of a count of distinct ids is 0.8 percent.
ID_PRECISION = 14
#: Values a salary sketch keeps at each level: ranks are off by about 0.2 percent.
SALARY_PRECISION = 2000


def summarise_files(raw: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per extract file and cleaned department, over its distinct lines that pass the rules."""
    lines = raw.select(*EXTRACT_ORDER, *RAW_COLUMNS).dropDuplicates(["src_file", "src_line"])
    accepted, _ = split_valid(flag_rows(lines, as_of))
    clean = clean_accepted(accepted, as_of, keep=EXTRACT_ORDER)
    cents = (F.col("salary") * 100).cast("bigint")
    return clean.groupBy("src_file", "extracted_at", "department").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_agg("employee_id", ID_PRECISION).alias("ids"),
        F.sum("salary").cast("decimal(20,2)").alias("salary_total"),
        F.min("salary").alias("salary_min"),
        F.max("salary").alias("salary_max"),
        F.when(F.count("salary") > 0, F.kll_sketch_agg_bigint(cents, SALARY_PRECISION)).alias("salaries"),
    )


def stored_files(spark: SparkSession, store: str) -> DataFrame:
    """Files whose summaries are in ``store``, and the run that added each; none if it isn't there yet."""
    return read_if_there(spark, f"{store}/files", "src_file string, added_by string")


def add_files(raw: DataFrame, store: str, as_of: dt.date | str) -> None:
    """Store summaries of the files in ``raw`` that ``store`` doesn't know; others stay untouched.

    The list of files is written last. Summaries of a run that stopped before that don't count
    (see :func:`read_summaries`), and the next run makes them anew.
    """
    run = uuid.uuid4().hex
    known = stored_files(raw.sparkSession, store).select("src_file")
    new_rows = raw.join(known, "src_file", "left_anti")
    summarise_files(new_rows, as_of).withColumn("added_by", F.lit(run)).write.mode("append").parquet(f"{store}/summaries")
    new_rows.select("src_file").distinct().withColumn("added_by", F.lit(run)).write.mode("append").parquet(f"{store}/files")


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The stored summaries of all files that a finished run added."""
    return spark.read.parquet(f"{store}/summaries").join(stored_files(spark, store), ["src_file", "added_by"], "left_semi")


def pay_by_period(summaries: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Headcount and pay per period and department, from stored summaries alone.

    A file belongs to a period if it was extracted from its first day on and before its last.
    ``employees`` and ``salary_median`` are estimates; everything else is exact.
    """
    spans = F.array(*[F.struct(F.lit(start).alias("period_from"), F.lit(end).alias("period_to")) for start, end in periods])
    day = F.col("extracted_at").cast("date")
    inside = F.filter(spans, lambda p: (p["period_from"] <= day) & (day < p["period_to"]))
    merged = summaries.withColumn("_span", F.explode(inside)).select("_span.*", "*").groupBy("period_from", "period_to", "department").agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("employees"),
        F.sum("salary_total").cast("decimal(20,2)").alias("salary_total"),
        F.min("salary_min").alias("salary_min"),
        F.max("salary_max").alias("salary_max"),
        F.kll_merge_agg_bigint("salaries").alias("_salaries"),
    )
    median = F.when(F.col("salary_total").isNotNull(), F.kll_sketch_get_quantile_bigint("_salaries", F.lit(0.5)))
    return merged.withColumn("salary_median", (median.cast("decimal(20,2)") / 100).cast("decimal(10,2)")).drop("_salaries")
