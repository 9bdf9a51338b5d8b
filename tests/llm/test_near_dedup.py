"""Near-duplicate groups against all pairs of small tables."""

from __future__ import annotations

import random
import re

from recordclean.llm import near_dedup
from recordclean.llm.near_dedup import near_duplicate_groups


def plain_groups(texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    ids = sorted(texts)
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[a]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, b"") for i, t in texts.items()], "doc_id long, text string, digest binary")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == plain_groups(texts)


def test_chains_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 5)  # several tiles per bucket
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    texts = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE ", 5: "a b c d", 6: "a b c d e", 7: "a b c d e f", 8: "é É"}
    words = list(base)
    for i in range(20, 60):  # each differs a little from the one before, so the ends differ much
        words = list(words)
        for _ in range(rng.choice([1, 2, 5, 7])):
            words[rng.randrange(200)] = f"n{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    texts[70] = texts[33].upper()
    check(spark, texts)


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e  f")], "doc_id long, text string")
    rows = sorted((r.doc_id or -1, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect())
    assert rows == [(-1, None, True), (2, 2, True), (5, 2, False), (5, 2, False)]


def test_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
