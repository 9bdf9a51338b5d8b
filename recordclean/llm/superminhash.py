"""SuperMinHash signatures of many sets at once.

Every element draws a random permutation of the signature's slots. At step ``j`` it
offers the value ``j + r`` (``r`` random in [0, 1)) to its ``j``-th slot, and each slot
keeps the least offer. Because an element never offers twice to one slot, the estimates
of set similarity vary less than with independent hash functions, and a set is finished
as soon as all its slots are taken: large sets need one or two steps, not one per slot.
"""

from __future__ import annotations

import numpy as np

from recordclean.llm.text_arrays import mix

_STEP = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1
_OPEN = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(elements: np.ndarray, offsets: np.ndarray, slots: int = 128) -> np.ndarray:
    """One row of ``slots`` values per set; ``elements[offsets[s]:offsets[s + 1]]`` is set ``s``.

    Two sets agree in a slot with a probability equal to their Jaccard similarity. Empty
    sets get a row of the greatest value.
    """
    sizes = np.diff(offsets)
    result = np.full(len(sizes) * slots, _OPEN)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    swaps: list[np.ndarray] = []
    for step in range(slots):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64(_STEP * (step + 1) & _WORD))
        other = step + ((drawn >> np.uint64(32)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        # Earlier steps swapped slot i with slot swaps[i]; follow them back to the slot drawn now.
        slot = other
        for i in range(step - 1, -1, -1):
            slot = np.where(slot == swaps[i], i, slot)
        swaps.append(other)
        offer = (np.uint64(step) << np.uint64(32)) | (drawn & np.uint64(0xFFFFFFFF))
        np.minimum.at(result, owner * slots + slot, offer)
        unfinished = (result.reshape(-1, slots) == _OPEN).any(axis=1)[owner]
        if not unfinished.all():
            elements, owner = elements[unfinished], owner[unfinished]
            swaps = [s[unfinished] for s in swaps]
    return result.reshape(-1, slots)


def band_hashes(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` neighbouring slots; different bands never share a hash by design."""
    bands = signature.shape[1] // rows
    parts = signature[:, : bands * rows].reshape(-1, bands, rows)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(_STEP), parts.shape[:2]).copy()
    for r in range(rows):
        key = mix(key ^ parts[:, :, r])
    return key
