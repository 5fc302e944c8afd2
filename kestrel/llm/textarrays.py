"""Texts as NumPy arrays: words, hashes of spans, and sliding minima.

Everything here works on one Arrow batch inside a task.  Hashes are the
same in every process, so they can be shuffled and joined on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

#: True for the bytes that separate words: space, tab, newline, \v, \f, \r.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins and ends; null is empty."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(bounds: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive rows [i, j) that together hold about ``size`` bytes, one row at least."""
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield i, j
        i = j


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << max(10, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    terms = values.astype(np.uint64) + np.uint64(1)
    terms *= _powers(_BASE, n)[: len(values)]
    np.cumsum(terms, out=sums[1:])
    return sums, _powers(_INVERSE, n)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span values[start:end]; equal content gives equal hashes."""
    sums, inverse = _sums(values)
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def gram_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of k consecutive values."""
    if len(values) < k:
        return np.zeros(0, np.uint64)
    sums, inverse = _sums(values)
    return mixed((sums[k:] - sums[:-k]) * inverse[: len(values) - k + 1])


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WHITE[data]
    edge = inside[1:] != inside[:-1]
    edge[bounds[1:-1]] |= inside[bounds[1:-1]] & inside[bounds[1:-1] + 1]  # a text that begins where another ends within a word
    starts, ends = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
    return starts, ends, np.searchsorted(starts, bounds)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values
