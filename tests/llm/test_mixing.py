"""Targets, rounding and the words a mix takes."""

from __future__ import annotations

import numpy as np

from recordclean.llm import mixing
from recordclean.llm.mixing import mix_documents, mixture, trade


def plain_targets(totals):
    """Share by weight, cap, and share the excess again until nobody is above."""
    names = sorted((n for n in totals if n is not None), key=lambda n: n.encode()) + [None] * (None in totals)
    weight = {n: (3, 1, 2)[i % 3] for i, n in enumerate(names)}
    left, open_names, target = 1.5 * sum(totals.values()), set(names), {}
    while open_names:
        level = left / sum(weight[n] for n in open_names)
        over = {n for n in open_names if level * weight[n] > 2 * totals[n]}
        target |= {n: 2.0 * totals[n] if n in over else level * weight[n] for n in (over or open_names)}
        left -= sum(target[n] for n in over)
        open_names = open_names - over if over else set()
    return target


def check(docs, slack):
    rows = mixture(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    size = {r.doc_id: len([w for w in (r.text or "").split(" ") if w]) for r in docs.collect()}
    totals = {}
    for d, s in source.items():
        totals[s] = totals.get(s, 0) + size[d]
    target, taken = plain_targets(totals), dict.fromkeys(totals, 0)
    assert len(rows) == len(source)
    for r in rows:
        assert r.size == size[r.doc_id] and r.source_size == totals[source[r.doc_id]]
        assert abs(r.target - target[source[r.doc_id]]) < 1e-6 * max(1, r.target)
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] += r.taken
    for s in totals:
        assert abs(taken[s] - target[s]) <= slack
    return rows


def test_small_blocks_meet_the_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 7)
    rows = [(i, " ".join(["w"] * (i * 37 % 60)), [None, "b", "a", "é", "Z", "hot", "hot", "hot"][i % 8], 0) for i in range(400)] + [(900, None, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    first = check(docs, 60)
    again = mixture(docs.repartition(5)).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    copies = mix_documents(docs)
    assert copies.columns == docs.columns
    assert copies.count() == sum(r.taken // r.size for r in first if r.size)


def test_trades_are_fair():
    size, part = np.array([10.0, 4.0, 7.0, 9.0]), np.array([3.0, 1.0, 5.0, 4.0])
    runs = np.array([trade(size, part, s) for s in range(4000)])
    assert np.allclose(runs.sum(axis=1), part.sum())
    assert np.abs(runs.mean(axis=0) - part).max() < 0.3


def test_no_rows_and_no_words(spark):
    schema = "doc_id long, text string, source string"
    assert mixture(spark.createDataFrame([], schema)).count() == 0
    rows = mixture(spark.createDataFrame([(1, "", "a"), (2, None, None), (None, " ", "a")], schema)).collect()
    assert [(r.target, r.taken) for r in rows] == [(0.0, 0)] * 3
