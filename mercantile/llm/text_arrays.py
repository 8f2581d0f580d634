"""Whole Arrow columns of text as flat NumPy arrays: hashes of words and of character runs without a Python loop.

Hashes are polynomials modulo 2**64 in a fixed odd base, passed through a
bit mixer.  Texts are handled in slices of a few megabytes to bound memory; a
longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    return _powers(base, max(SLICE_BYTES + 1, 1 << (n - 1).bit_length() if n > SLICE_BYTES else 0))[:n]


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column in slices: first row, UTF-8 bytes, and the offsets of its rows in them. NULL counts as empty."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def is_blank(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a blank between words."""
    return _SPACE[data]


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first byte of every word; with ``lower`` A-Z count as a-z."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    blank = is_blank(data)
    after_blank = np.ones(n + 1, bool)
    after_blank[1:] = blank
    after_blank[offsets] = True
    starts = np.flatnonzero(after_blank[:-1] & ~blank)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64), starts
    values = (_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    values[blank] = 0
    values *= powers(_BASE, n)
    hashes = mix(np.add.reduceat(values, starts) * powers(_INVERSE, n)[starts])
    return hashes, np.searchsorted(offsets, starts, "right") - 1, starts


def word_shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` words; a row with fewer words gives one run of them all."""
    if not len(hashes):
        return hashes, rows
    base = np.uint64(_BASE)
    joined = hashes[: max(0, len(hashes) - size + 1)].copy()
    for k in range(1, size):
        joined = joined * base + hashes[k : k + len(joined)]
    whole = rows[: len(joined)] == rows[size - 1 :] if len(joined) else np.empty(0, bool)
    found, where = [mix(joined[whole])], [rows[: len(joined)][whole]]
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    counts = np.diff(np.r_[first, len(rows)])
    for n in range(1, size):
        at = first[counts == n]
        if len(at):
            short = hashes[at].copy()
            for k in range(1, n):
                short = short * base + hashes[at + k]
            found.append(mix(short + np.uint64(n)))
            where.append(rows[at])
    return np.concatenate(found), np.concatenate(where)


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes, by its first byte."""
    n = len(data)
    if n < size:
        return np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(_INVERSE, n)[: n - size + 1])
