"""Constraint enforcement against a table filled row by row; all rows are made up."""

from __future__ import annotations

import os
import random

import pytest

from recordclean.operators import enforcement
from recordclean.operators.enforcement import enforce_constraints, take_by_two_keys
from recordclean.plans import load_jobs
from recordclean.schemas import LENGTH_LIMITS


def one_by_one(rows):
    keys, values, taken = set(), set(), set()
    for place, key, value in sorted(rows):
        if key not in keys and value not in values:
            keys.add(key)
            values.add(value)
            taken.add(place)
    return taken


def chain(n):
    """Row i shares its key with the row before it and its value with the row after, or the reverse."""
    return [(i, (i + 1) // 2, f"v{i // 2}") for i in range(n)]


@pytest.mark.parametrize("walked", [5, 60, 200_000])
def test_equal_to_filling_row_by_row(spark, monkeypatch, walked):
    monkeypatch.setattr(enforcement, "WALKED_ROWS", walked)
    pick = random.Random(walked)
    tables = [chain(61), [(i, pick.randrange(60), f"v{pick.randrange(60)}") for i in range(200)]]
    tables.append([(i, i if i % 3 else 7, "shared" if i % 2 else f"v{i}") for i in range(150)])
    for rows in tables:
        got = take_by_two_keys(spark.createDataFrame(rows, "place long, key long, value string")).collect()
        assert len(got) == len({r.place for r in got}) and {r.place for r in got} == one_by_one(rows)


def test_no_rows(spark):
    assert take_by_two_keys(spark.createDataFrame([], "place long, key long, value string")).count() == 0


def test_outcomes_and_their_order(spark):
    text = {c: "x" for c in LENGTH_LIMITS} | {"full_name": "x"}
    offered = [
        {"employee_id": 1, "email": "a"}, {"employee_id": None, "email": "n"}, {"employee_id": 2, "email": "a"},
        {"employee_id": 2, "email": "b"}, {"employee_id": 1, "email": "b"}, {"employee_id": 3, "email": "c", "state": "TEXAS"},
        {"employee_id": 3, "email": "c"}, {"employee_id": 4, "email": "c"}, {"employee_id": 4, "email": "d"}, {"employee_id": 5, "email": None},
    ]
    rows = [text | {"hire_date": "2020-01-01", "line": i} | r for i, r in enumerate(offered)]
    schema = ", ".join(f"{c} {'int' if c in ('employee_id', 'line') else 'string'}" for c in sorted(rows[0]))
    frame = spark.createDataFrame([tuple(r[c] for c in sorted(r)) for r in rows], schema)
    got = [r.outcome for r in enforce_constraints(frame, order_by=["line"]).orderBy("line").collect()]
    assert got == ["loaded", "not null", "unique email", "loaded", "primary key", "length", "loaded", "unique email", "loaded", "not null"]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_load_equals_row_by_row(spark, data_root, table_set, tmp_path):
    data_dir = os.path.join(data_root, table_set)
    rows = load_jobs.ordered_clean_rows(spark, data_dir).orderBy("extracted_at", "src_file", "src_line").collect()
    keys, emails, want = set(), set(), {}
    for r in rows:
        if None in (r.employee_id, r.first_name, r.last_name, r.full_name, r.email, r.hire_date):
            outcome = "not null"
        elif any(r[c] is not None and len(r[c]) > n for c, n in LENGTH_LIMITS.items()):
            outcome = "length"
        elif r.employee_id in keys:
            outcome = "primary key"
        elif r.email in emails:
            outcome = "unique email"
        else:
            outcome = "loaded"
            keys.add(r.employee_id)
            emails.add(r.email)
        want[r.src_file, r.src_line] = (r.employee_id, r.email, outcome)
    got = {(r.src_file, r.src_line): tuple(r[2:]) for r in load_jobs.constraint_enforced_load(spark, data_dir).collect()}
    assert got == want and len({o for *_, o in want.values()}) > 3
