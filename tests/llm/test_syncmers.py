"""Fingerprints: what they are taken from, and what they tell apart."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from recordclean.llm import syncmers
from recordclean.llm.syncmers import compare_with_edits


def check(docs):
    rows = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert sorted(rows) == [i for i, _ in texts]
    by_text = {}
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        r = rows[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest()), i
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert text != following or r.near_next == 1
    return rows


def test_documents(spark, sf_mid, monkeypatch):
    monkeypatch.setattr(syncmers, "BLOCK_ROWS", 5)
    rows = check(spark.read.parquet(f"{sf_mid}/documents.parquet")).values()
    long = [r for r in rows if r.n_chars > 400]
    assert sum(r.near_edited > 0.5 for r in long) > 0.97 * len(long)
    assert sum(r.near_next < 0.2 for r in long) > 0.9 * len(long)


def test_odd_texts(spark):
    texts = ["", None, " ", "one", "one two", "a b c", "é ü ñ 数字 x y z w", "same same same same same same", "a b c", "end"]
    check(spark.createDataFrame([(i * i * 1000 - 5, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int"))
    check(spark.createDataFrame([(7, "only one text here")], "doc_id long, text string"))
    assert compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    repeated = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c d e f")], "doc_id long, text string")
    assert compare_with_edits(repeated).filter(F.col("fingerprint") != "").count() == 3
