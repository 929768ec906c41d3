"""Vectorised word hashing over Arrow string columns.

A word is a run of characters other than space and the controls tab to
carriage return. Hashes are 64-bit, equal for equal words (A-Z and a-z count
as equal), and computed straight from the UTF-8 buffer in slices of bounded
size, so a very long text costs no more memory than many short ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a single longer word widens its own slice.
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the input reaches every bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    chars = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return chars[bounds[0] : bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def word_hashes(chars: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the position in that list at which each row begins."""
    n = len(chars)
    first_of_row = np.zeros(n + 1, bool)
    first_of_row[bounds] = True
    hashes, starts = [], []
    at = 0
    while at < n:
        end = min(n, at + SLICE_BYTES)
        while end < n and not (_SEPARATOR[chars[end - 1]] or first_of_row[end]):
            ahead = chars[end : end + SLICE_BYTES]
            stop = np.flatnonzero(_SEPARATOR[ahead] | first_of_row[end : end + len(ahead)])
            end += int(stop[0]) if len(stop) else len(ahead)
            if len(stop):
                break
        part = _LOWER[chars[at:end]]
        gap = _SEPARATOR[part]
        new = first_of_row[at:end]
        begins = ~gap
        begins[1:] &= gap[:-1] | new[1:]
        ends = ~gap
        ends[:-1] &= gap[1:] | new[1:]
        begin, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        size = max(SLICE_BYTES, 1 << int(len(part)).bit_length())
        power, inverse = _powers(size)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[: len(part)], out=sums[1:])
        hashes.append(mix((sums[stop] - sums[begin]) * inverse[begin]))
        starts.append(begin + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)
