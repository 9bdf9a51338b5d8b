"""Byte pair ids against the tokenizer library, and the round trip."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken

from recordclean.llm.bpe_fold import read_ranks
from recordclean.llm.byte_pairs import decode_texts, encode_texts, merge_long
from recordclean.llm.jobs import tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def check(spark, docs, path, library):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decode_texts(encode_texts(docs, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id]), r.doc_id
        assert bytes(r.decoded) == texts[r.doc_id].encode(), r.doc_id


def test_odd_texts(spark, path, library):
    texts = [None, "", " ", " \n\n  a", "it's  they'll", "a  b  c", "\x1c x \x1d\x1e", "数字１２ ²½ नमस्ते", "x" * 5000, "éa" * 400, "tail  ", "!!??... ***", "<|endoftext|>", "\r\n\t x\x00y", "👩‍👩‍👧 🙂🙂"]
    docs = spark.createDataFrame([(i, t, b"", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids binary, n long")
    check(spark, docs, path, library)


def test_documents(spark, sf_small, path, library):
    check(spark, spark.read.parquet(f"{sf_small}/documents.parquet"), path, library)


def test_decoding_in_the_same_task(spark, sf_small, path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    rows = encode_texts(docs, path, decode=True).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(bytes(r.decoded) == (r.text or "").encode() for r in rows)


def test_long_pieces(path, library):
    ranks = read_ranks(path)
    for piece in (b"a" * 777, b"banana" * 99, "ñandú".encode() * 60, bytes(range(97, 123)) * 20):
        assert merge_long(piece, ranks) == library.encode_ordinary(piece.decode())


def test_empty_table(spark, path):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
