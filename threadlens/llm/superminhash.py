"""SuperMinHash signatures of shingle sets, computed for many sets at once.

Each element visits the signature's positions in a random order of its own and
offers its rank in that order plus a random fraction. A position keeps the
smallest offer. Within one element the ranks are a permutation, not independent
draws, which lowers the variance of the similarity estimate. Ranks are offered
in rounds: a set whose positions are all filled after a round can't get a smaller
offer later and stops, so a long text is done after a round or two.
"""

from __future__ import annotations

import numpy as np

from threadlens.llm.arrow_text import mix

#: Positions of a signature; a prime, so that equal steps visit every position once.
POSITIONS = 127
_FRACTION_BITS = 25
_UNFILLED = np.uint32(0xFFFFFFFF)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words per row, and where each row begins.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    sizes = np.diff(bounds)
    counts = np.where(sizes >= width, sizes - width + 1, (sizes > 0).astype(np.int64))
    starts = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=starts[1:])
    row = np.repeat(np.arange(len(counts)), counts)
    begin = bounds[row] + np.arange(starts[-1]) - starts[row]
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = np.zeros(len(begin), np.uint64)
    for k in range(width):
        inside = k < sizes[row]
        out = out * np.uint64(0x2545F4914F6CDD1D) + np.where(inside, padded[begin + k], np.uint64(k + 1))
    return mix(out), starts


def signatures(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of POSITIONS values per set; repeated elements change nothing. Empty sets stay unfilled."""
    sets = len(bounds) - 1
    flat = np.full(sets * POSITIONS, _UNFILLED, np.uint32)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    m = np.uint64(POSITIONS)
    place = elements % m
    step = np.uint64(1) + (elements >> np.uint64(20)) % (m - np.uint64(1))
    for rank in range(POSITIONS):
        if not len(elements):
            break
        salt = np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        fraction = mix(elements + salt) >> np.uint64(64 - _FRACTION_BITS)
        offer = fraction.astype(np.uint32) | np.uint32(rank << _FRACTION_BITS)
        np.minimum.at(flat, owner * POSITIONS + place.astype(np.int64), offer)
        open_sets = flat.reshape(sets, POSITIONS).max(axis=1) == _UNFILLED
        more = open_sets[owner]
        if not more.all():
            elements, owner, place, step = elements[more], owner[more], place[more], step[more]
        place = (place + step) % m
    return flat.reshape(sets, POSITIONS)


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of `rows` signature values, different for each band."""
    bands = values.shape[1] // rows
    keys = np.empty((len(values), bands), np.uint64)
    for b in range(bands):
        key = np.full(len(values), b + 1, np.uint64)
        for k in range(rows):
            key = mix(key * np.uint64(0x2545F4914F6CDD1D) + values[:, b * rows + k].astype(np.uint64))
        keys[:, b] = key
    return keys

