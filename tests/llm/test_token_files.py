"""Packed token files against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordclean.llm import simple8b
from recordclean.llm.jobs import token_files, tokenizer_file
from recordclean.llm.token_files import read_token_index, write_token_files


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60000), st.integers(0, 2**64 - 1)), max_size=80), max_size=6))
def test_simple8b_round_trip(runs):
    values = np.array([v for r in runs for v in r], np.uint64)
    starts = np.cumsum([0, *map(len, runs)])[:-1].astype(np.int64)
    words, offsets = simple8b.encode(values, starts)
    assert simple8b.decode(words).tolist() == values.tolist()
    for k, run in enumerate(runs):
        assert simple8b.decode(words[offsets[k] :])[: len(run)].tolist() == run


def expected(rows, path, end_id):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start, result = 0, []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4")
        result.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return result


@pytest.fixture
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("byte_bpe_50k.json")


def test_files_hold_what_the_tokenizer_gives(spark, sf_mid, vocabulary):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.orderBy("doc_id").collect()]
    got = token_files(spark, sf_mid).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == expected(rows, vocabulary, 2)


def test_odd_texts(spark, tmp_path, vocabulary):
    texts = [None, "", " ", "  \n\n ", "a", " lead", "trail  ", "it's  they'll 'twas", "tab\tand\r\nline", "<|endoftext|>", "a  b  c", "naïve… 数字１２ ²", "x" * 50000, "\x1c \x00 z", "don't stop", "Straße, école!? ***"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, shard string, size int").repartition(3)
    write_token_files(docs, str(tmp_path / "out"), vocabulary, end_id=2)
    got = read_token_index(spark, str(tmp_path / "out")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == expected(rows, vocabulary, 2)


def test_empty_table(spark, tmp_path, vocabulary):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "out"), vocabulary)
    assert read_token_index(spark, str(tmp_path / "out")).count() == 0
