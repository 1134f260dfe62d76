"""Numpy helpers for Arrow batches of texts: bytes, words and 64-bit hashes.

Texts are handled as one UTF-8 buffer with offsets, so the cost per batch is a
few vector operations and not a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Space, tab, line feed, vertical tab, form feed and carriage return end a word.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C13  # odd, so that it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 2**64)
_SYMBOLS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; nulls are empty."""
    pa.default_memory_pool().release_unused()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``size`` bytes each (more only for one longer text)."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = last


def small_batches(batches: Iterable[pa.RecordBatch], text: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of ``text`` each; one longer text stays whole."""
    for batch in batches:
        for first, last in slices(text_bytes(batch.column(text))[1], size):
            yield batch.slice(first, last - first)


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words never cross texts.

    ``breaks`` tells for each byte whether it stands between words.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    starts = inside[1:-1] & ~inside[:-2]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] = inside[1:-1][borders]
    begin = np.flatnonzero(starts)
    ends = inside[1:-1] & ~inside[2:]
    ends[borders - 1] = inside[1:-1][borders - 1]
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(offsets, begin, side="right") - 1


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hash`` turns it into the hash of any span."""
    n = len(data) + 1
    if len(_powers[0]) < n:
        size = max(n, 1 << 21)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    np.cumsum(_SYMBOLS[data] * _powers[0][: n - 1], out=total[1:])
    return total


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, equal for equal bytes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * _powers[1][starts])


def window_hash(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive 64-bit values along the first axis."""
    n = max(0, len(values) - size + 1)
    total = np.zeros((n, *values.shape[1:]), dtype=np.uint64)
    for i in range(size):
        total *= np.uint64(_BASE)
        total += values[i : i + n]
    return mix(total)
