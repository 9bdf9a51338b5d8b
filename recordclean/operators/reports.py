"""Summaries of the clean table: headcount, pay, tenure, age and status reports.

Means are exact: the decimal sum over the count, rounded half up once at the end, so a
department of 10,000 salaries of 0.01 and 10,001 of 0.00 averages to 0.00.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordclean.schemas import REASON_EMAIL, REASON_FUTURE, REASON_MISSING

BANDS = ("Junior", "Mid", "Senior")


def exact_mean(c: str | Column, scale: int, precision: int = 12) -> Column:
    """Mean of the non-NULL values with one half-up rounding; NULL when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(F.try_divide(F.sum(c), F.count(c)), scale).cast(f"decimal({precision},{scale})")


def rows() -> Column:
    return F.count(F.lit(1)).alias("rows")


def share_of_total(count_col: str, *partition: str) -> Column:
    """A count over the total of its group, as a double (used on aggregated frames)."""
    return F.col(count_col).cast("double") / F.sum(count_col).over(Window.partitionBy(*partition))


def dept_summary(clean: DataFrame) -> DataFrame:
    """Headcount, pay range and mean tenure per department; largest headcount first."""
    summary = clean.groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"),
        exact_mean("salary", 2).alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        exact_mean("tenure_years", 1, 4).alias("avg_tenure_years"),
    )
    return order_report(summary, "headcount", descending=True, then="department")


def salary_band_summary(clean: DataFrame) -> DataFrame:
    """Headcount and mean salary per band, lowest mean first (NULL mean last)."""
    summary = clean.groupBy("salary_band").agg(F.count(F.lit(1)).alias("headcount"), exact_mean("salary", 2).alias("avg_salary"))
    return order_report(summary, "avg_salary", then="salary_band")


def clean_count(clean: DataFrame) -> DataFrame:
    return clean.agg(rows())


def band_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("salary_band").agg(rows())


def dept_avg_salary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("department").agg(exact_mean("salary", 2).alias("avg_salary"))


def order_report(df: DataFrame, by: str, descending: bool = False, then: str | None = None) -> DataFrame:
    """Order like a relational report: NULLs last ascending, first descending; ties by ``then``, ascending."""
    order = F.col(by).desc_nulls_first() if descending else F.col(by).asc_nulls_last()
    return df.orderBy(order, *([F.col(then).asc_nulls_last()] if then else []))


def preview(df: DataFrame, order_by: list[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a fixed order (a distributed top-n, not a sort of all rows)."""
    return df.orderBy(*order_by).limit(n)


def headcount_by_dept_status(clean: DataFrame) -> DataFrame:
    """Headcount per department and status with department subtotals and a grand total."""
    return clean.rollup("department", "status").agg(
        (F.grouping("department") == 1).alias("is_total_dept"),
        (F.grouping("status") == 1).alias("is_total_status"),
        rows(),
    ).select("department", "status", "is_total_dept", "is_total_status", "rows")


def hires_by_month(clean: DataFrame) -> DataFrame:
    """Hires per department and month with a running total per department."""
    monthly = (
        clean.filter(F.col("hire_date").isNotNull())
        .groupBy("department", F.trunc("hire_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("hires"))
    )
    running = Window.partitionBy("department").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_hires", F.sum("hires").over(running))


def tenure_distribution(clean: DataFrame) -> DataFrame:
    """Clean rows per whole year of tenure and their share of all clean rows."""
    counts = clean.groupBy(F.floor("tenure_years").cast("int").alias("years")).agg(rows())
    return counts.withColumn("share", share_of_total("rows"))


def age_band_distribution(clean: DataFrame) -> DataFrame:
    """Headcount and mean salary per ten-year age band."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")
    return clean.groupBy(band).agg(rows(), exact_mean("salary", 2).alias("avg_salary"))


def attrition_by_department(clean: DataFrame) -> DataFrame:
    """Share of each department whose cleaned status is Terminated or Inactive."""
    return (
        clean.groupBy("department")
        .agg(
            rows(),
            F.count_if(F.col("status") == "Terminated").alias("terminated"),
            F.count_if(F.col("status") == "Inactive").alias("inactive"),
        )
        .withColumn("attrition_rate", (F.col("terminated") + F.col("inactive")).cast("double") / F.col("rows"))
    )


def pay_band_mix(clean: DataFrame) -> DataFrame:
    """Headcount per department and band as columns, with the department total."""
    pivot = clean.groupBy("department").pivot("salary_band", list(BANDS)).agg(F.count(F.lit(1)))
    counts = {b.lower(): F.coalesce(F.col(b), F.lit(0)).cast("bigint") for b in BANDS}
    total = counts["junior"] + counts["mid"] + counts["senior"]
    return pivot.select("department", *[v.alias(k) for k, v in counts.items()], total.alias("total"))


def email_domain_headcount(clean: DataFrame) -> DataFrame:
    """Clean rows and distinct addresses per email domain."""
    return clean.groupBy("email_domain").agg(rows(), F.count_distinct("email").alias("distinct_emails"))


def ranked_top(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    """Top ``n`` rows under ``order`` with a 1-based rank; only ``n`` rows reach the window."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def top_email_domains(clean: DataFrame, n: int = 10) -> DataFrame:
    counts = clean.groupBy("email_domain").agg(rows())
    return ranked_top(counts, [F.col("rows").desc(), F.col("email_domain").asc()], n, ["email_domain", "rows"])


def salary_outliers(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Salaries more than ``threshold`` population standard deviations from the department mean.

    Statistics are aggregated per department (map-side combined) and joined back, so a
    large department never has to sit in one window partition.
    """
    salary = F.col("salary").cast("double")
    stats = clean.groupBy("department").agg(F.avg(salary).alias("_mean"), F.stddev_pop(salary).alias("_std"))
    joined = clean.filter(F.col("salary").isNotNull()).join(
        stats.withColumnRenamed("department", "_dept"), F.col("department").eqNullSafe(F.col("_dept"))
    )
    z = (F.col("salary").cast("double") - F.col("_mean")) / F.col("_std")
    return joined.filter((F.col("_std") > 0) & (F.abs(F.col("salary").cast("double") - F.col("_mean")) > threshold * F.col("_std"))).select(
        "employee_id", "department", "salary", z.alias("z")
    )


def salary_percentiles(clean: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) per department."""
    return (
        clean.filter(F.col("salary").isNotNull())
        .groupBy("department")
        .agg(
            F.count("salary").alias("n"),
            F.percentile(F.col("salary").cast("double"), F.lit(0.5)).alias("median"),
            F.percentile(F.col("salary").cast("double"), F.lit(0.9)).alias("p90"),
        )
    )


def approx_salary_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile per department from a mergeable quantile sketch.

    The rank error is at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx(F.col("salary").cast("double"), F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.9)]), accuracy)
    agg = clean.filter(F.col("salary").isNotNull()).groupBy("department").agg(F.count("salary").alias("n"), q.alias("_q"))
    return agg.select("department", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))])


def reject_reason_counts() -> list[Column]:
    """Per-reason counts of flagged rows, for use inside an aggregation."""
    reason = F.col("_reject_reason")
    return [
        F.count_if(reason == REASON_MISSING).alias("missing"),
        F.count_if(reason == REASON_EMAIL).alias("invalid_email"),
        F.count_if(reason == REASON_FUTURE).alias("future"),
    ]


def reject_rate_by_department(flagged: DataFrame) -> DataFrame:
    """Kept rows and rejects per reason for each raw department text."""
    agg = flagged.groupBy("department").agg(F.count(F.lit(1)).alias("kept"), *reject_reason_counts())
    rate = (F.col("missing") + F.col("invalid_email") + F.col("future")).cast("double") / F.col("kept")
    return agg.withColumn("reject_rate", rate)
