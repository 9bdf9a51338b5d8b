"""Jobs that turn a shared keyed table into dirty employee records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordclean.sources.io import read_table
from recordclean.sources.synthetic import synthesize_employees


def synthesize_dirty_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty employee rows from ``orders``: key = order key, group = customer, hire date = order date."""
    return synthesize_employees(read_table(spark, data_dir, "orders"), "o_orderkey", "o_custkey", "o_orderdate")
