"""Approximate reports stay inside their stated error bounds against exact counts."""

from __future__ import annotations

import os

import pytest

from recordclean.plans import jobs, quality_jobs
from tests.helpers import duck

from recordclean.plans.clean_sql import over_clean


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_emails_within_bounds(spark, data_root, table_set):
    data = os.path.join(data_root, table_set)
    got = {r.domain: r.approx_emails for r in quality_jobs.approx_distinct_emails_by_domain(spark, data).collect()}
    exact = dict(
        duck(
            data,
            """SELECT split_part(e, '@', -1) AS domain, COUNT(DISTINCT e) FROM
               (SELECT lower(trim(email, ' ')) AS e FROM employees_raw) WHERE contains(e, '@') GROUP BY 1""",
        )
    )
    assert set(got) == set(exact)
    for domain, n in exact.items():
        assert abs(got[domain] - n) <= max(0.05 * n, 2 if n < 40 else 0)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, table_set):
    data = os.path.join(data_root, table_set)
    got = {r.manager_id: r.approx_rows for r in quality_jobs.approx_top_managers(spark, data).collect()}
    total = duck(data, "SELECT COUNT(*) FROM employees_raw")[0][0]
    exact = dict(duck(data, "SELECT manager_id, COUNT(*) FROM employees_raw WHERE manager_id IS NOT NULL GROUP BY 1"))
    for m, n in exact.items():
        if n >= 0.01 * total:
            assert m in got
        if n < 0.005 * total:
            assert m not in got
    for m, n in got.items():
        assert abs(n - exact[m]) <= 0.001 * total


def test_quantile_ranks_within_bounds(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    got = {r.department: r for r in jobs.approx_salary_quantiles_by_department(spark, data).collect()}
    values = {}
    for dept, salary in duck(data, over_clean("SELECT department, salary::DOUBLE FROM clean WHERE salary IS NOT NULL")):
        values.setdefault(dept, []).append(salary)
    for dept, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[dept].n == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(got[dept], name)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            # Ranks are whole numbers, so p * n may sit up to one rank away from any value.
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(0.01 * n, 1.0)
