"""Wall-clock timestamps do not move when the session runs in another time zone."""

from __future__ import annotations

import os

import pytest

from recordclean.plans import history_jobs, history_sql, load_jobs, quality_jobs, quality_sql
from tests.helpers import assert_same


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_timestamps_are_zone_free(new_york, data_root):
    data = os.path.join(data_root, "odd")
    assert_same(quality_jobs.audited_clean_rows(new_york, data), data, quality_sql.AUDITED_CLEAN_ROWS_SQL)
    assert_same(history_jobs.out_of_order_versions(new_york, data), data, history_sql.OUT_OF_ORDER_VERSIONS_SQL)
    assert_same(load_jobs.incremental_extract_load(new_york, data), data, history_sql.INCREMENTAL_EXTRACT_LOAD_SQL)
