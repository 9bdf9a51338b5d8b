"""What late files change in figures that were already published."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.functions.columns import as_timestamp_literal, parse_money
from recordclean.operators.validate import flag_rows, split_valid
from recordclean.schemas import EXTRACT_ORDER, REQUIRED_COLUMNS


def restated_payroll(raw: DataFrame, cutoffs: Sequence[dt.datetime]) -> DataFrame:
    """Headcount and payroll per cut-off and department, as reported then and as known now.

    At each cut-off the cleaning job sees the raw rows received before it (reported) or those
    extracted before it, however late they arrived (restated). One aggregation finds the
    surviving row of every id for all cut-offs: for the reported figures the first row among
    those received in time; for the restated ones the first row of all, if it was extracted in
    time, as the survivor order starts with the extract time. Departments have a row if either
    figure counts anybody.
    """
    carried = dict.fromkeys([*EXTRACT_ORDER, *REQUIRED_COLUMNS, "department", "salary"])
    row = F.struct(*carried)
    at = [as_timestamp_literal(c) for c in cutoffs]
    names = [f"received_{i}" for i in range(len(at))]
    first = raw.groupBy(F.col("employee_id").alias("id")).agg(
        F.min(row).alias("first"), *[F.min(F.when(F.col("received_at") < c, row)).alias(name) for c, name in zip(at, names)]
    )
    runs = [F.struct(c.alias("cutoff"), F.lit(True).alias("reported"), F.col(name).alias("row")) for c, name in zip(at, names)]
    runs += [F.struct(c.alias("cutoff"), F.lit(False).alias("reported"), F.when(F.col("first.extracted_at") < c, F.col("first")).alias("row")) for c in at]
    survivors = first.select(F.inline(F.array(*runs))).filter("row IS NOT NULL").select(F.to_date("cutoff").alias("cutoff"), "reported", "row.*")
    clean, _ = split_valid(flag_rows(survivors, F.col("cutoff")))
    salary, reported = parse_money("salary"), F.col("reported")
    none = F.lit(0).cast("decimal(20,2)")
    figures = clean.groupBy("cutoff", "department").agg(
        F.count_if(reported).alias("reported_headcount"),
        F.count_if(~reported).alias("restated_headcount"),
        F.coalesce(F.sum(F.when(reported, salary)), none).cast("decimal(20,2)").alias("reported_payroll"),
        F.coalesce(F.sum(F.when(~reported, salary)), none).cast("decimal(20,2)").alias("restated_payroll"),
    )
    change = (F.col("restated_headcount") - F.col("reported_headcount")).alias("headcount_change")
    return figures.select("cutoff", "department", "reported_headcount", "restated_headcount", change, "reported_payroll", "restated_payroll")
