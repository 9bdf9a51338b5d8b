"""Simple-8b: integers packed into 64-bit words, vectorised over numpy arrays.

The top four bits of a word select how many values it holds and how wide they are. A
value too wide for any selector is escaped: selector 0, then the value alone in the next
word. Words are little-endian on disk.
"""

from __future__ import annotations

import numpy as np

ESCAPE = 0
#: Values in a word and bits of each, by selector; 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0], dtype=np.int64)
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0], dtype=np.int64)


def encode(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned values; every position in ``starts`` begins a new word.

    Returns the words and the word offset of each start, so that a reader can decode from
    any of them. ``starts`` ascends and begins with 0; equal starts are empty runs.
    """
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    begins = np.zeros(n, bool)
    begins[starts[starts < n]] = True
    selector = np.full(n, ESCAPE, np.int8)
    fits = values < 1 << 60
    for s in range(14, 0, -1):
        # What fits a denser selector also fits every sparser one, so candidates only shrink.
        selector[fits] = s
        if s == 1:
            break
        narrow = values < 1 << int(WIDTHS[s - 1])
        fits &= narrow
        narrow &= ~begins
        for k in range(1, min(int(COUNTS[s - 1]), n + 1)):
            fits[: n - k] &= narrow[k:]
            fits[n - k] = False
        if not fits.any():
            break
    step = COUNTS[selector].astype(np.uint8).tobytes()
    at, chosen = 0, []
    while at < n:
        chosen.append(at)
        at += step[at]
    at = np.array(chosen)
    kind = selector[at].astype(np.int64)
    cells = 1 + (kind == ESCAPE)
    place = np.cumsum(cells) - cells
    words = np.zeros(place[-1] + cells[-1], np.uint64)
    words[place] = kind.astype(np.uint64) << np.uint64(60)
    for s in np.unique(kind):
        own = np.flatnonzero(kind == s)
        if s == ESCAPE:
            words[place[own] + 1] = values[at[own]]
            continue
        first, packed = at[own], words[place[own]]
        for k in range(COUNTS[s]):
            packed |= values[first + k] << np.uint64(k * WIDTHS[s])
        words[place[own]] = packed
    return words, np.append(place, len(words))[np.searchsorted(at, starts)]


def decode(words: np.ndarray) -> np.ndarray:
    """The packed values, in order."""
    if not len(words):
        return np.zeros(0, np.uint64)
    kind = (words >> np.uint64(60)).astype(np.int64)
    # The word after an escape is a bare value, even if its top bits look like a selector.
    head = np.ones(len(words), bool)
    for at in np.flatnonzero(kind == ESCAPE).tolist():
        if head[at]:
            head[at + 1] = False
    at = np.flatnonzero(head)
    kind = kind[at]
    counts = COUNTS[kind]
    place = np.cumsum(counts) - counts
    values = np.zeros(place[-1] + counts[-1], np.uint64)
    for s in np.unique(kind):
        own = np.flatnonzero(kind == s)
        if s == ESCAPE:
            values[place[own]] = words[at[own] + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            values[place[own] + k] = (words[at[own]] >> np.uint64(k * WIDTHS[s])) & mask
    return values
