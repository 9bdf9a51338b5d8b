"""Repeated passages against planted ones."""

from __future__ import annotations

import random
import re

from recordclean.llm.repeated_passages import find_repeats, remove_repeats

# Made up for the test.
PASSAGE = " ".join(f"clause{i} é." if i % 9 == 8 else f"clause{i}" for i in range(60)) + "."
own = lambda k, n=30: " ".join(f"own{k}x{i}" for i in range(n)) + "."


def test_planted_passages(spark):
    texts = {
        1: own(1) + "\n" + PASSAGE + "\n" + own(11), 2: own(2) + " " + PASSAGE.upper().replace("É", "é") + " " + own(22), 3: PASSAGE.replace(" ", "  ") + "\n\n", 4: own(4) + "\nShort line.",
        5: own(5) + "\nShort line.", 6: None, 7: "", 8: " \n ", 9: PASSAGE.replace("clause30", "other"),
    }
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()] + [(3, texts[3], 3), (None, PASSAGE, 0)], "doc_id long, text string, version int")
    found = {(r.doc_id, r.kept_doc_id): r for r in find_repeats(docs).collect()}
    assert set(found) == {(2, 1), (3, 1)} | {k for k in found if k[0] == 9}
    at = found[2, 1]
    assert texts[2][at.start : at.end].strip() == PASSAGE.upper().replace("É", "é")
    left = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    assert left[2] == own(2) + " " + own(22) and left[3] == ""
    assert all(left[i] == texts[i] for i in (1, 4, 5, 6, 7, 8)) and left[None] == PASSAGE


def test_passages_that_begin_and_end_inside_units(spark):
    # Made up for the test: 52 words each, cut out of their sentences; the last holds no whole sentence or only parts of one.
    plain = [f"part{i}" for i in range(120)]
    short = [w + "." * (i % 11 == 5) for i, w in enumerate(plain)]
    halves = [f"half{i}" + "." * (i == 60) for i in range(120)]
    long = [f"long{i}" for i in range(120)]
    texts = {}
    for k, words in enumerate((short, halves, long)):
        texts[10 * k + 1] = " ".join(words)
        texts[10 * k + 2] = f"{own(10 * k + 2)[:-1]} {' '.join(words[35:87])} {own(10 * k + 3)}"
        texts[10 * k + 4] = f"{own(10 * k + 4)[:-1]} {' '.join(words[35:84])} {own(10 * k + 5)}"
    # An earlier text that holds only a whole sentence of the passage doesn't hide the longer match.
    texts[0] = " ".join(short[39:50])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in find_repeats(docs).collect()}
    assert set(found) == {2, 12, 22}
    for k, words in enumerate((short, halves, long)):
        r = found[10 * k + 2]
        assert r.n_words == 52 and r.kept_doc_id == 10 * k + 1
        assert texts[r.doc_id][r.start : r.end].split() == words[35:87]


def plain_passages(texts: dict[int, str], size: int) -> set[tuple[int, int, int]]:
    """Document, first word and length of every passage, by looking up each run and unit one by one."""
    words = {i: t.lower().split() for i, t in texts.items()}
    runs, units = {}, {}
    for i in sorted(texts):
        for w in range(len(words[i]) - size + 1):
            runs.setdefault(tuple(words[i][w : w + size]), []).append((i, w))
        at = 0
        for unit in re.split(r"(?<=[.!?])\s+|\s*\n\s*", texts[i].strip()):
            units.setdefault(tuple(unit.lower().split()), []).append((i, at))
            at += len(unit.split())
    spans = [(i, w, size) for (j, v), *rest in runs.values() for i, w in rest if i != j or w >= v + size]
    spans += [(i, w, len(unit)) for unit, (_, *rest) in units.items() for i, w in rest]
    found = []
    for i, w, n in sorted(spans):
        if found and found[-1][0] == i and w <= found[-1][1] + found[-1][2]:
            found[-1][2] = max(found[-1][2], w + n - found[-1][1])
        else:
            found.append([i, w, n])
    return {tuple(x) for x in found if x[2] >= size}


def test_every_passage_is_found(spark):
    # Made-up words; pieces of earlier texts are copied, edited, broken into other lines and repeated in place.
    rng = random.Random(5)
    texts = {}
    for i in range(300):
        words = []
        while len(words) < rng.choice([0, 5, 30, 90]):
            source = texts[rng.randrange(i)].split() if i and rng.random() < 0.5 else rng.choice([words, []])
            at = rng.randrange(len(source) + 1)
            piece = source[at : at + rng.randrange(40)]
            if piece and rng.random() < 0.4:
                piece[rng.randrange(len(piece))] = "edit."
            words += piece or [f"w{rng.randrange(200)}" + "." * (rng.random() < 0.1) for _ in range(rng.randrange(1, 12))]
        texts[i] = "".join(w + rng.choice([" "] * 12 + ["\n", "  "]) for w in words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    for size in (1, 7, 12):
        found = {(r.doc_id, len(texts[r.doc_id][: r.start].split()), r.n_words) for r in find_repeats(docs, size).collect()}
        assert found == plain_passages(texts, size)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_repeats(docs).count() == 0 and remove_repeats(docs).count() == 0


def test_spans_repeat_earlier_text(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = find_repeats(docs).collect()
    assert rows
    for r in rows:
        passage = texts[r.doc_id][r.start : r.end]
        assert len(passage.split()) == r.n_words >= 50 and r.kept_doc_id <= r.doc_id
