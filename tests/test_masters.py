"""Master records against linking all records one by one."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from recordclean.operators.masters import _records
from recordclean.plans import roster_jobs
from recordclean.plans.jobs import raw_extract
from recordclean.plans.pipeline import DEFAULT_AS_OF
from recordclean.sources.io import read_table


def one_by_one(records):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in records:
        name = (r.first_name, r.last_name)
        if r.email not in (None, "", "unknown@company.com"):
            parent[find((name, r.system, r.id))] = find((name, "email", r.email))
    people = defaultdict(list)
    for r in records:
        people[find(((r.first_name, r.last_name), r.system, r.id))].append(r)
    out = []
    for rows in people.values():
        hris, roster = (sorted({r.id for r in rows if r.system == s and r.id is not None}, key=str.encode) for s in "HR")
        person = f"H:{hris[0]}" if hris else f"R:{roster[0]}" if roster else None
        values = []
        for v in ("email", "department", "status"):
            latest = sorted((tuple(r.place), r[v]) for r in rows if r.place is not None and r[v] is not None)
            least = sorted((r[v] for r in rows if r.place is None and r[v] is not None), key=str.encode)
            values.append(latest[-1][1] if latest else least[0] if least else None)
        out.append((person, rows[0].first_name, rows[0].last_name, tuple(hris), tuple(roster), *values))
    return out


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_equal_to_linking_one_by_one(spark, data_root, table_set):
    data_dir = os.path.join(data_root, table_set)
    records = _records(raw_extract(spark, data_dir), read_table(spark, data_dir, "roster_extract"), DEFAULT_AS_OF).collect()
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in roster_jobs.staff_master_records(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(one_by_one(records), key=repr)
    assert any(len(r[3]) > 1 for r in got) and any(r[3] and r[4] for r in got)
