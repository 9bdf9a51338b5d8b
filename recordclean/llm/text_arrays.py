"""Words and word shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a longest run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. All functions work on the bytes of many texts laid end to
end, so their cost is a few array operations per slice of texts, not per word. They run
inside Spark tasks on slices of bounded size; nothing here knows about Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = [0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_AS_IS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _AS_IS.copy()
_LOWER[65:91] = _AS_IS[97:123]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; kept while the process lives."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:n]


@dataclass
class Texts:
    """Bytes of several texts end to end; text ``t`` is ``data[offsets[t]:offsets[t + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_bytes(texts: pa.Array) -> Texts:
    """The bytes of an Arrow string column; null reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths.astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """Byte range of every word, and per text the range of its words."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: Texts) -> Words:
    """Words of each text, in order."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    inside = ~BLANK[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    starts[heads] = inside[heads]
    ends[tails] = inside[tails]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def words_with_blanks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, counting the white space before it, and each text's first word.

    White space at the end of a text counts as a word.
    """
    begins = np.zeros(len(texts.data) + 1, bool)
    begins[find_words(texts).end] = True
    begins[texts.offsets] = True
    begins = np.flatnonzero(begins[:-1])
    return begins, np.searchsorted(begins, texts.offsets)


def range_hashes(texts: Texts, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand.

    ``lower`` reads A-Z as a-z. Ranges ascend; long data is worked off in slices, since the
    sums take many times its size.
    """
    n = len(texts.data)
    if n > 2 * SLICE_BYTES and len(start) > 1:
        cuts = np.unique(np.append(np.searchsorted(start, np.arange(0, n, SLICE_BYTES)), len(start)))
        parts = []
        for a, b in zip(cuts, cuts[1:]):
            own = Texts(texts.data[start[a] : end[b - 1]], texts.offsets)
            parts.append(range_hashes(own, start[a:b] - start[a], end[a:b] - start[a], lower) if b - a < len(start) else _hashes(own, start - start[0], end - start[0], lower))
        return np.concatenate(parts)
    return _hashes(texts, start, end, lower)


def _hashes(texts: Texts, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    n = len(texts.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER if lower else _AS_IS)[texts.data] * _power_table(_BASE, n), out=sums[1:])
    moved = (sums[end] - sums[start]) * _power_table(_INVERSE, n + 1)[start]
    return mix(moved + (end - start).astype(np.uint64) * np.uint64(_PLACE[0]))


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``hashes[first:last]``, order included."""
    n = len(hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _power_table(_BASE, n), out=sums[1:])
    return mix((sums[last] - sums[first]) * _power_table(_INVERSE, n + 1)[first] + (last - first).astype(np.uint64))


def shingles(hashes: np.ndarray, words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and the offsets between texts.

    A text with fewer than ``size`` words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = words.counts()
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    n = len(hashes)
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined += padded[k : n + k] * np.uint64(_PLACE[k % 5] + 2 * (k // 5))
    whole = np.maximum(counts - size + 1, np.minimum(counts, 1))
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = words.first[t], words.first[t + 1]
        joined[a] = sum((int(h) * (_PLACE[k % 5] + 2 * (k // 5)) for k, h in enumerate(hashes[a:b])), int(b - a)) % (1 << 64)
    offsets = np.concatenate([[0], np.cumsum(whole)])
    place = np.arange(offsets[-1]) + np.repeat(words.first[:-1] - offsets[:-1], whole)
    found = mix(joined[place])
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        found[a:b].sort()
    fresh = np.ones(len(found), bool)
    fresh[1:] = found[1:] != found[:-1]
    fresh[offsets[:-1][whole > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return found[fresh], kept[offsets]
