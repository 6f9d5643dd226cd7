"""Vectorised word hashes: words of many texts at once, straight from Arrow's UTF-8 buffers.

A word is a run of bytes other than ASCII white space (space, and tab to carriage return).
Its hash depends on its bytes alone, so equal words hash alike in every text and task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 20
TEXT_BYTES = 4 << 20
#: Odd multipliers of the polynomial hashes: one over bytes, one over word hashes.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_AS_IS = np.arange(1, 257, dtype=np.uint64)
_LOWER = _AS_IS.copy()
_LOWER[65:91] = _AS_IS[97:123]
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """Words of consecutive texts: text t holds the words from first[t] up to first[t + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to n."""
    known = _POWERS.get(base)
    if known is None or len(known[0]) <= n:
        size = max(n + 1, SLAB_BYTES + 1)
        inverse = pow(base, -1, 1 << 64)
        known = tuple(np.cumprod(np.array([1, *[b] * (size - 1)], np.uint64)) for b in (base, inverse))
        if size <= 4 * SLAB_BYTES:
            _POWERS[base] = known
    return known


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each run; equal runs hash alike wherever they lie."""
    up, down = powers(base, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False, between: np.ndarray = _WHITE) -> Words:
    """Words of the texts data[offsets[t]:offsets[t + 1]]; starts and ends count bytes in data.

    `between` marks the bytes that part words, `lower` hashes A to Z as lower case.
    """
    white = np.ones(len(data) + 2, bool)
    white[1:-1] = between[data]
    begins, stops = white[:-1] & ~white[1:], white[1:] & ~white[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    joined = inner[~white[inner] & ~white[inner + 1]]  # a text ends in a word and the next begins with one
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    table = _LOWER if lower else _AS_IS
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):  # in slabs, cut between words
        to = max(word + 1, int(np.searchsorted(ends, starts[word] + SLAB_BYTES, "right")))
        at = starts[word]
        hashes[word:to] = run_hashes(table[data[at : ends[to - 1]]], starts[word:to] - at, ends[word:to] - at, BYTE_BASE)
        word = to
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = (column.fill_null("") if column.null_count else column).cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str = "text", most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `most` bytes of text, one text at least, to bound a task's memory."""
    _, offsets = buffers(batch.column(text))
    row = 0
    while row < batch.num_rows:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield batch.slice(row, to - row)
        row = to
