"""Predecessor pairing through a global sort, checked against a plain walk, with a hot key."""

from __future__ import annotations

import random

from recordclean.operators.sequence import with_previous


def test_with_previous_handles_a_hot_key(spark):
    rng = random.Random(5)
    # Key 1 holds most rows, so it spans several range partitions; key None and small keys too.
    rows = [(1 if rng.random() < 0.7 else rng.choice([None, 2, 3, 4]), i, rng.randint(0, 9)) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k int, t int, v int")
    for descending in (False, True):
        got = {
            (r.k, r.t): (r.prev_exists, r.prev_v, r.prev_t)
            for r in with_previous(df, "k", ["t"], ["v", "t"], descending=descending, partitions=7).collect()
        }
        want = {}
        by_key = {}
        for k, t, v in rows:
            by_key.setdefault(k, []).append((t, v))
        for k, items in by_key.items():
            items.sort(reverse=descending)
            prev = None
            for t, v in items:
                want[(k, t)] = (True, prev[1], prev[0]) if prev else (False, None, None)
                prev = (t, v)
        assert got == want


def test_bucketed_pairing_matches_global_pairing(spark):
    from pyspark.sql import functions as F

    rng = random.Random(9)
    # One hot key spread over buckets, some buckets empty for some keys.
    rows = [(1 if rng.random() < 0.6 else rng.choice([2, 3, 4]), i, rng.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    for descending in (False, True):
        plain = {(r.k, r.t): tuple(r)[3:] for r in with_previous(df, "k", ["t"], ["v"], descending, partitions=5).collect()}
        bucketed = {
            (r.k, r.t): tuple(r)[3:]
            for r in with_previous(df, "k", ["t"], ["v"], descending, bucket=F.floor(F.col("t") / 97)).collect()
        }
        assert bucketed == plain
