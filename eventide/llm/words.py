"""Words and word shingles of whole Arrow text columns, as numpy arrays.

A word is a maximal run of bytes other than space and tab to carriage return;
only A-Z are lower-cased.  Texts are handled in slices of bounded size, so
memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# One random odd 64-bit value per byte value; the seed fixes all hashes.
_RNG = np.random.default_rng(20240506)
BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n`` at least."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column end to end, and each row's offsets in them;
    a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of runs of rows with at most
    ``limit`` bytes together, or of a single longer row."""
    data, offsets = utf8(column)
    at, rows = 0, len(offsets) - 1
    while at < rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def lower_latin(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z and the accented capitals of Western Europe in lower case."""
    data = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[accented] += 32
    return data


def word_bounds(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and each row's offsets in the words;
    ``outside`` marks the byte values between words."""
    inside = ~outside[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


class Ranges:
    """64-bit hashes of byte ranges of ``data``, equal for equal content."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(BASE, len(data))[:len(data)], out=self.sums[1:])
        self.shift = powers(BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts] + (ends - starts).astype(np.uint64))


class Lookup:
    """Finds 64-bit hashes in a table; most absent ones cost one bit test."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys & np.uint64(0xFFFFF)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are in the table, and where in its ``keys``."""
        maybe = np.flatnonzero(self.seen[hashes & np.uint64(0xFFFFF)])
        at = np.searchsorted(self.keys, hashes[maybe])
        at[at == len(self.keys)] = 0
        hit = self.keys[at] == hashes[maybe] if len(self.keys) else np.zeros(0, bool)
        return maybe[hit], self.order[at[hit]]


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct word shingles as sorted 64-bit hashes, and the
    rows' offsets in them.  A row with fewer than ``size`` words has its whole
    word sequence as its one shingle; a row without words has none."""
    data = LOWER[data]
    starts, ends, rows = word_bounds(data, offsets)
    words = Ranges(data)(starts, ends)
    factors = powers(BASE, size)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        joined += words[i:i + len(joined)] * factors[i]
    joined = mix(joined)
    found, sizes = [], np.zeros(len(offsets), np.int64)
    for r in range(len(offsets) - 1):
        a, b = int(rows[r]), int(rows[r + 1])
        if b - a >= size:
            own = np.unique(joined[a:b - size + 1])
        elif b > a:
            own = mix((words[a:b] * factors[:b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            continue
        found.append(own)
        sizes[r + 1] = len(own)
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), np.cumsum(sizes)
