"""Word hashes don't depend on where a word stands or how the data is cut."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from recordclean.llm.text_arrays import find_words, range_hashes, text_bytes


def test_long_data_hashes_like_short():
    texts = pa.array([f"word{i % 977} Ünd{i % 13} " * 40 for i in range(9000)] + ["x" * 3_000_000 + " word5"])
    found = text_bytes(texts)
    words = find_words(found)
    hashes = range_hashes(found, words.start, words.end, lower=True)
    raw = found.data.tobytes()
    known: dict[bytes, int] = {}
    for a, b, h in zip(words.start[::50], words.end[::50], hashes[::50]):
        assert known.setdefault(raw[a:b].lower(), int(h)) == int(h)
    alone = text_bytes(pa.array(["word5"]))
    assert hashes[-1] == range_hashes(alone, np.array([0]), np.array([5]), lower=True)[0]
    assert len(set(known.values())) == len(known)
