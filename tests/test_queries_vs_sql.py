"""Every job that has a DuckDB restatement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.helpers import assert_same
from recordclean.plans import (
    clean_sql,
    jobs,
)


def test_clean_rows_match_sql(spark, data_root):
    for table_set in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, table_set)
        assert_same(jobs.clean_rows(spark, data_dir), data_dir, clean_sql.CLEAN_ROWS_SQL)
