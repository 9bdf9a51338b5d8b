"""Texts as files of token ids, packed with Simple-8b.

The files are Parquet tables in which a row is a block of consecutive documents: their
ids, how many tokens each has, the 64-bit word at which each begins, and the words. A
reader can decode a whole block at once or go straight to one document.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordclean.llm import simple8b
from recordclean.llm.text_arrays import range_hashes, slices, text_bytes, words_with_blanks

#: Bytes of text behind one block of documents.
BLOCK_BYTES = 16 << 20
#: Words whose ids a worker keeps for its next blocks.
KEPT_WORDS = 300_000

FILE_SCHEMA = "shard int, block int, doc_ids array<long>, n_tokens array<long>, first_word array<long>, words binary"

# White space beyond ASCII; texts with it are encoded whole, because a run of mixed white space must not be cut.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
# A line feed, a blank and one word of Western letters, then plain punctuation: each part is encoded alone.
_PLAIN = re.compile(r"(\n?)( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([.,;:!?*$%&#()]*)")


class _ByteLetters(dict):
    """How a byte-level tokenizer spells each character, asked of the tokenizer once."""

    def __init__(self, tokenizer: Tokenizer):
        self.spell = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.spell(chr(code)))
        return self[code]


class TextEncoder:
    """Encodes many texts with a byte-level BPE tokenizer, each distinct word once.

    Byte-level pre-tokenizers always cut between a character and the blank after it, so a
    text's ids are those of its words, each with the white space before it, end to end.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.letters = _ByteLetters(self.tokenizer)
        self.kept: dict[str, bytes] = {}
        self.by_word = type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel" and self.tokenizer.normalizer is None

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of each of many distinct words, as 32-bit integers."""
        tokenize, letters, kept = self.tokenizer.model.tokenize, self.letters, self.kept
        packed = lambda part: array("I", [t.id for t in tokenize(part.translate(letters))]).tobytes()
        result = [kept.get(word) for word in words]
        marks: dict[str, bytes] = {"": b""}
        rest: list[int] = []
        for i, word in enumerate(words):
            if result[i] is not None:
                continue
            plain = _PLAIN.fullmatch(word)
            if plain is None:
                rest.append(i)
                continue
            feed, stem, mark = plain.groups()
            for part in (feed, mark):
                if part not in marks:
                    marks[part] = packed(part)
            result[i] = marks[feed] + packed(stem) + marks[mark]
            if len(kept) < KEPT_WORDS:
                kept[word] = result[i]
        for i, ids in zip(rest, self.whole([words[i] for i in rest])):
            result[i] = array("I", ids).tobytes()
        return result

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has; null reads as empty."""
        found = text_bytes(texts)
        whole = found.data.tobytes().decode()
        if not self.by_word or _OTHER_SPACE.search(whole):
            ids = self.whole([t or "" for t in texts.to_pylist()])
            return np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64)
        start, first = words_with_blanks(found)
        end = np.append(start[1:], len(found.data))
        _, chosen, word = np.unique(range_hashes(found, start, end), return_index=True, return_inverse=True)
        raw = found.data.tobytes()
        distinct = self.words([raw[a:b].decode() for a, b in zip(start[chosen].tolist(), end[chosen].tolist())])
        sizes = np.array([len(x) for x in distinct], np.int64) // 4
        ids = np.frombuffer(b"".join(distinct), np.uint32)
        offset = np.cumsum(sizes) - sizes
        size = sizes[word]
        before = np.cumsum(size) - size
        taken = np.repeat(offset[word] - before, size) + np.arange(size.sum())
        return ids[taken], np.diff(np.append(before, size.sum())[first])


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def _packed(tokenizer_path: str, end_id: int | None):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        shard, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, limit=BLOCK_BYTES):
                ids, counts = encoder.encode(part.column("text"))
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    counts = counts + 1
                words, first = simple8b.encode(ids, np.cumsum(counts) - counts)
                yield pa.RecordBatch.from_pylist(
                    [{"shard": shard, "block": block, "doc_ids": part.column("doc_id").to_pylist(), "n_tokens": counts, "first_word": first, "words": words.astype("<u8").tobytes()}],
                    schema=pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("first_word", pa.list_(pa.int64())), ("words", pa.binary())]),
                )
                block += 1

    return pack


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None) -> None:
    """Encode ``text`` and write the ids to a new folder, in ascending order of ``doc_id``.

    ``end_id`` is appended to each document. Shards are ranges of ``doc_id``. A null text is
    an empty one, a null ``doc_id`` comes first, and rows that repeat a ``doc_id`` stand
    next to each other, in order of their texts. Only these two columns are read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_packed(tokenizer_path, end_id), FILE_SCHEMA).write.parquet(path)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = simple8b.decode(np.frombuffer(row["words"], "<u8")).astype("<u4")
            counts = np.array(row["n_tokens"], np.int64)
            cuts = np.append(0, np.cumsum(counts))
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["shard"]] * n, pa.int32()),
                    pa.array([row["block"]] * n, pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(cuts[:-1]),
                    pa.array(counts),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                ],
                names=["shard", "block", "doc_id", "place", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark, path: str) -> DataFrame:
    """Read the files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the checksum
    of its decoded ids as little-endian 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = files.select("shard", "block", F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)").alias("size"))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    # One row per shard, so the running total is a small sort; blocks are then counted within their shard.
    shards = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("shard_start"))
    inner = (F.sum("size").over(Window.partitionBy("shard").orderBy("block")) - F.col("size")).alias("block_start")
    blocks = sizes.select("shard", "block", inner).join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("before"))
    docs = files.mapInArrow(_unpacked, "shard int, block int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return docs.join(blocks, ["shard", "block"]).select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
