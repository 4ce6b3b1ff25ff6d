"""Text columns as flat arrays inside a task.

Operators that work on characters or bytes take an Arrow batch apart into
blocks of about a megabyte, so memory stays bounded however long a batch is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def utf8_blocks(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """``(rows, data, bounds)``: whole rows holding about ``limit`` bytes of
    ``column``; row ``i`` is ``data[bounds[i]:bounds[i + 1]]`` in UTF-8.
    Null counts as empty text."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
            own = bounds[start:end + 1]
            yield batch.slice(start, end - start), data[own[0]:own[-1]], own - own[0]
            start = end


def words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: a longest run of bytes that
    ``in_word`` (256 booleans) marks, within one row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    filled = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[filled] = inside[1:-1][filled]
    lasts = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    ends[lasts] = inside[1:-1][lasts]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(bounds, starts, "right") - 1


_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from running sums of a polynomial
    modulo 2^64 (so spans cost the same whatever their length)."""
    n = len(data)
    powers, inverse = _powers((n >> 20) + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@lru_cache(2)
def _powers(millions: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    both = []
    for base in (int(_ODD), pow(int(_ODD), -1, 1 << 64)):
        powers = np.full((millions << 20) + 1, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers, out=powers))
    return both[0], both[1]


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
