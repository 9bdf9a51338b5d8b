"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordclean.llm import hard_negatives
from recordclean.llm.hard_negatives import SortedLists, mine_hard_negatives, top_in_windows

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows):
    """The same result by scoring all pairs, one anchor at a time."""
    kept = {}
    for i, v, label, _ in sorted((r for r in rows if None not in r[:3]), key=lambda r: (r[0], r[2])):
        if all(c is not None and math.isfinite(c) for c in v):
            kept.setdefault(i, ([math.floor(256 * float(np.float32(c))) for c in v], label))
    out = set()
    for a, (va, la) in kept.items():
        if a % 50:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, (v, label) in kept.items() if i != a)
        for p, pid, _ in [s for s in scored if s[2] == la][:5]:
            hard = [(n, i) for n, i, label in scored if label != la and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, pid, rank, i, -p, -n) for rank, (n, i) in enumerate(hard[:3], 1)}
    return out


def made_up_rows(n, seed):
    """Vectors around a few centres, with copies, zeros and broken ones among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(n):
        v = (centres[i % 6] + rng.normal(size=8) * 0.7).round(1).tolist()
        rows.append((i, v if i % 9 else rows[-1][1] if rows else v, int(rng.integers(0, 3)), "x"))
    rows[60] = (60, [0.0] * 8, 1, None)
    rows += [(None, [1.0] * 8, 1, "x"), (1001, None, 1, "x"), (1002, [1.0] * 8, None, "x"), (1003, [1.0, float("nan")] + [1.0] * 6, 1, "x")]
    rows += [(1004, [float("inf")] + [1.0] * 7, 1, "x"), (1050, [None] + [1.0] * 7, 1, "x"), (7, rows[7][1], rows[7][2], "again")]
    return rows


@pytest.mark.parametrize("block", [1 << 18, 400])
def test_equal_to_scoring_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block)
    rows = made_up_rows(420, 3)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert len(got) == len(set(got)) > 50
    assert set(map(tuple, got)) == plain(rows)


def test_large_components_keep_exact_scores(spark):
    rows = [(i, [3e6 + i * 64, 2e6 - i * 32], i % 2, "x") for i in range(60)]
    rows += [(100 + i, [1.6e6 + i * 64, 1e6], 1, "x") for i in range(20)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert set(map(tuple, got)) == plain(rows) and got


def test_walk_stops_before_the_end():
    rng = np.random.default_rng(1)
    values = np.floor(256 * rng.normal(size=(4000, 2)))
    lists, anchor = SortedLists(values), np.array([300.0, -20.0])
    met = []
    walk = lists.walk
    lists.walk = lambda a: (met.append(len(step[0])) or step for step in walk(a))
    ids = np.arange(4000)
    (near, scores), = top_in_windows(lists, ids, np.ones(4000, bool), anchor, [(-np.inf, np.inf)], 5)
    assert near.tolist() == np.lexsort((ids, -(values @ anchor)))[:5].tolist()
    assert sum(met) < 1000


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).count() == 0
