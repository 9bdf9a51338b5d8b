"""Quality measures and verdicts against a plain restatement."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa

from recordclean.llm.quality_rules import RULES, apply_rules, first_rejection, judge

# Made up for the test: prose, junk, repeats and odd white space.
PROSE = " ".join(f"word{i} goes to place{i}" for i in range(40))
TEXTS = [
    None, "", "  \n ", "one", "a b c a b c", PROSE, PROSE + "\nSame line here\nSame line here\n\n \n \n", "x " * 100,
    " ".join(f"w{i}***" for i in range(80)), PROSE.upper(), "é ü ß\tñ\x0bö" * 30, "1 22 333 " + " ".join(str(i * 77) for i in range(90)),
    "line\nline\r\nline\nline", "|<>#*$%&", PROSE * 300,
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def check(rows, expected):
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(expected[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words long")
    rows = judge(docs).collect()
    assert len(rows) == len(TEXTS)
    check(rows, dict(enumerate(TEXTS)))
    kept = {r.doc_id for r in rows if r.kept}
    assert {5, 6} <= kept and not kept & {7, 8, 9, 11}
    assert {r.doc_id for r in apply_rules(docs).collect()} == kept


def test_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    check(judge(docs).collect(), {r.doc_id: r.text for r in docs.collect()})


def test_order_does_not_change_verdicts():
    texts = pa.array([t for t in TEXTS])
    forward, backward = first_rejection(texts, RULES), first_rejection(texts, RULES[::-1])
    assert ((forward < 0) == (backward < 0)).all()


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
