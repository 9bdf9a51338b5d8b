"""Licence notices, planted in made-up text and found in the documents."""

from __future__ import annotations

import re

from recordclean.llm.licenses import NOTICES, scan_licenses


def filler(k, n):
    return " ".join(f"f{k}x{i}" for i in range(n))


def test_every_notice_is_found_at_every_offset(spark):
    rows = [(i * 100 + k, f"{filler(i, k)} {text.upper()} {filler(i, 30)}") for i, (_, text) in enumerate(NOTICES) for k in range(7)]
    rows += [(9000, None), (9001, ""), (9002, "the MIT"), (9003, filler(1, 5000)), (9004, "licensed under the rule of law")]
    found = {(r.doc_id, r.license) for r in scan_licenses(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, license int")).collect()}
    assert found >= {(i * 100 + k, name) for i, (name, _) in enumerate(NOTICES) for k in range(7)}
    assert not [d for d, _ in found if d >= 9000]
    # Notices that begin alike are told apart.
    assert found == {(i * 100 + k, name) for i, (name, _) in enumerate(NOTICES) for k in range(7)}


def test_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    wanted = {(r.doc_id, name) for r in docs.collect() for name, text in NOTICES if text in (r.text or "")}
    assert wanted and {(r.doc_id, r.license) for r in scan_licenses(docs).collect()} == wanted


def test_every_licence_line_of_the_documents_is_known(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    lines = {r.doc_id: found[0] for r in docs.collect() if (found := re.findall(r"(?:[Ll]icensed|[Rr]eleased) under [^\n]*", r.text or ""))}
    known = {r.doc_id for r in scan_licenses(docs).collect()}
    assert any("CC BY-NC" in line for line in lines.values())
    assert not {line for doc_id, line in lines.items() if doc_id not in known}


def test_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
