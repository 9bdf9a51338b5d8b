"""Byte-level BPE encoding and decoding of whole texts, without shuffling them.

Texts are cut into pieces by the tokenizer's split pattern. Each batch of texts carries
its distinct pieces to the merge fold of :mod:`recordclean.llm.bpe_fold`, which runs as
Spark expressions, and then spells its texts with the results. Pieces that are common in a
bounded sample are merged beforehand; they only save work, the result is the same without.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.llm.bpe_fold import merged_ids, rank_map, read_ranks
from recordclean.llm.text_arrays import range_hashes, slices, text_bytes, words_with_blanks

SAMPLE_ROWS = 20_000
COMMON_PIECES = 400_000
BATCH_BYTES = 5 << 20
#: Pieces whose ids are lined up at once.
SPELLED_PIECES = 100_000
#: Longer pieces are merged with a heap, because the fold copies its arrays at every merge.
LONG_PIECE = 256

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_OTHER_SPACE = regex.compile(r"[\p{White_Space}--[\x20\x09-\x0D]]", regex.V1)


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: merges the pair of least rank, leftmost first, in n log n steps."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))
    heap: list[tuple[int, int, int]] = []

    def offer(a: int) -> None:
        if a >= 0 and end[a] < n:
            stop = end[end[a]]
            rank = ranks.get(piece[a:stop])
            if rank is not None:
                heapq.heappush(heap, (rank, a, stop))

    for a in range(n):
        offer(a)
    while heap:
        _, a, stop = heapq.heappop(heap)
        if end[a] >= stop or end[a] < 0 or end[end[a]] != stop:
            continue
        end[end[a]], end[a] = -1, stop
        if stop < n:
            before[stop] = a
        offer(before[a])
        offer(a)
    ids, a = [], 0
    while a < n:
        ids.append(ranks[piece[a : end[a]]])
        a = end[a]
    return ids


def piece_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The number of each piece of all texts in order, pieces per text, and the distinct pieces by number.

    Texts are cut a slice at a time, as the search for words takes many times their size.
    """
    numbers: dict[str, int] = {}
    number = lambda piece: numbers.setdefault(piece, len(numbers))
    codes, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for part in slices(pa.record_batch([texts], ["text"])):
        found = text_bytes(part.column("text"))
        raw = found.data.tobytes()
        if _OTHER_SPACE.search(raw.decode()):
            rows = [[number(p) for p in PIECES.findall(t or "")] for t in part.column("text").to_pylist()]
            codes.append(np.array([c for r in rows for c in r], np.int32))
            counts.append(np.array([len(r) for r in rows], np.int64))
            continue
        # The pattern always cuts before white space, so words with their leading blanks split alone.
        start, first = words_with_blanks(found)
        end = np.append(start[1:], len(raw))
        _, chosen, word = np.unique(range_hashes(found, start, end), return_index=True, return_inverse=True)
        flat, sizes = array("q"), array("q")
        for a, b in zip(start[chosen].tolist(), end[chosen].tolist()):
            text = raw[a:b].decode()
            # Letters after at most one blank are one piece, which spares most words the pattern.
            split = [text] if text.removeprefix(" ").isalpha() else PIECES.findall(text)
            flat.extend(map(number, split))
            sizes.append(len(split))
        own, size = spread(np.array(flat, np.int64), np.array(sizes, np.int64), word)
        codes.append(own.astype(np.int32))
        counts.append(np.diff(np.concatenate([[0], np.cumsum(size)])[first]))
    return np.concatenate(codes), np.concatenate(counts), list(numbers)


def spread(flat: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``flat`` holds runs of ``sizes`` end to end; lines up run ``w`` for every ``w`` in ``which``, and gives their lengths."""
    offset, size = np.cumsum(sizes) - sizes, sizes[which]
    place = np.repeat(offset[which] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    return flat[place], size


def known_and_rare(known: pa.Array, rare: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces end to end and their number per piece: those in ``known``, as bytes, with ``rare`` lists in its gaps."""
    gaps = np.flatnonzero(known.is_null().to_numpy(zero_copy_only=False))
    sizes = pc.fill_null(pc.binary_length(known), 0).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    sizes[gaps] = pc.list_value_length(rare).to_numpy(zero_copy_only=False)
    merged = np.zeros(len(sizes), bool)
    merged[gaps] = True
    merged = np.repeat(merged, sizes)
    flat = np.empty(len(merged), np.uint32)
    flat[merged] = rare.flatten().to_numpy(zero_copy_only=False)
    flat[~merged] = np.frombuffer(b"".join(known.drop_null().to_pylist()), "<u4")
    return flat, sizes


def _common_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=BATCH_BYTES):
            codes, _, pieces = piece_codes(part.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array(np.bincount(codes, minlength=len(pieces)))], names=["piece", "n"])


def common_piece_ids(docs: DataFrame, table, rows: int = SAMPLE_ROWS, pieces: int = COMMON_PIECES) -> tuple[pa.Array, pa.Array]:
    """The commonest pieces of about ``rows`` texts, at most ``pieces`` of them, and their merged ids as bytes."""
    sample = docs.select("text").sample(min(1.0, rows / max(1, docs.count())), seed=1)
    counted = sample.mapInArrow(_common_pieces, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    common = counted.filter((F.col("n") > 1) & (F.octet_length("piece") <= LONG_PIECE)).orderBy(F.desc("n"), "piece").limit(pieces)
    found = common.repartition(16).select("piece", merged_ids(F.col("piece"), table).alias("ids")).toArrow().combine_chunks()
    if not found.num_rows:
        return pa.array([], pa.string()), pa.array([], pa.binary())
    ids = found["ids"].combine_chunks()
    ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
    # The ids lie end to end in memory, so their bytes only need new offsets.
    offsets = (ids.offsets.to_numpy() * 4).astype(np.int32)
    raw = pa.py_buffer(ids.values.to_numpy().astype("<u4").tobytes())
    return pa.array(found["piece"].to_pylist(), pa.string()), pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.tobytes()), raw])


def _one_list(values: pa.Array) -> pa.Array:
    """A column of one row, which holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def token_list(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of every token, by id."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole ``text`` as little-endian 32-bit integers.

    With ``decode``, also ``decoded``: what the ids decode to, in the same task, which spares
    each executor another Python process.

    Null and empty texts have no ids. Only ``doc_id`` and ``text`` are read; a null or
    repeated ``doc_id`` is returned as it is.
    """
    ranks = read_ranks(ranks_path)
    table = rank_map(ranks)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast((common_piece_ids(texts, table), ranks))
    by_id = spark.sparkContext.broadcast(token_list(ranks) if decode else [])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (common, common_ids), by_rank = known.value
        for batch in batches:
            for part in slices(batch, limit=BATCH_BYTES):
                codes, counts, found = piece_codes(part.column("text"))
                pieces = pa.array(found, pa.string())
                ids = common_ids.take(pc.index_in(pieces, value_set=common))
                long = pc.and_(pc.is_null(ids), pc.greater(pc.binary_length(pieces), LONG_PIECE))
                if pc.any(long).as_py():
                    merged = [np.array(merge_long(p.encode(), by_rank), "<u4").tobytes() for p in pieces.filter(long).to_pylist()]
                    ids = pc.replace_with_mask(ids, long, pa.array(merged, pa.binary()))
                packed = [pa.array([x.tobytes()], pa.binary()) for x in (counts, codes)]
                yield pa.RecordBatch.from_arrays(
                    [_one_list(part.column("doc_id")), *packed, _one_list(ids), _one_list(pieces.filter(pc.is_null(ids)))],
                    names=["doc_ids", "counts", "codes", "known", "rare"],
                )

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                flat, sizes = known_and_rare(row["known"].values, row["rare"].values)
                codes, doc_ids = np.frombuffer(row["codes"].as_py(), np.int32), row["doc_ids"].values
                cuts = np.concatenate([[0], np.cumsum(np.frombuffer(row["counts"].as_py(), np.int64))])
                # Some texts at a time, so that a task holds the ids of these only.
                parts = np.flatnonzero(np.diff(cuts[1:] // SPELLED_PIECES, prepend=-1)).tolist()
                for first, last in zip(parts, [*parts[1:], len(doc_ids)]):
                    ids, size = spread(flat, sizes, codes[cuts[first] : cuts[last]])
                    bounds = np.concatenate([[0], np.cumsum(size)])[cuts[first : last + 1] - cuts[first]].tolist()
                    raw = ids.astype("<u4").tobytes()
                    packed = [raw[4 * a : 4 * b] for a, b in zip(bounds, bounds[1:])]
                    columns = {"doc_id": doc_ids[first:last], "ids": pa.array(packed, pa.binary())}
                    if decode:
                        columns["decoded"] = pa.array([decode_ids(i, by_id.value) for i in packed], pa.binary())
                    yield pa.RecordBatch.from_pydict(columns)

    cut = texts.mapInArrow(split, "doc_ids array<long>, counts binary, codes binary, known array<binary>, rare array<string>")
    merged = cut.withColumn("rare", F.transform("rare", lambda piece: merged_ids(piece, table)))
    return merged.mapInArrow(spell, "doc_id long, ids binary" + (", decoded binary" if decode else ""))


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, to ``doc_id`` and ``ids``."""
    tokens = token_list(read_ranks(ranks_path))
    known = encoded.sparkSession.sparkContext.broadcast(tokens)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [decode_ids(ids, known.value) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(join, "doc_id long, ids binary, decoded binary")
