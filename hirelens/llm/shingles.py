"""Word shingles of whole texts, hashed with numpy over raw UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Work runs over slices of bounded
size, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17
_RATIO = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20).integers(1, _MASK, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POSITION = np.random.default_rng(21).integers(1, _MASK, 64, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & _MASK, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP = _powers(_RATIO, SLICE_BYTES + 1)
_DOWN = _powers(pow(_RATIO, -1, 1 << 64), SLICE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows of about SLICE_BYTES; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def small_batches(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of a few slices of text, whose shingles take little room at once."""
    for batch in batches:
        first = size = 0
        for row, data, offsets in text_slices(batch.column(text)):
            size += len(data)
            if size >= 8 * SLICE_BYTES:
                last = row + len(offsets) - 1
                yield batch.slice(first, last - first)
                first, size = last, 0
        if first < len(batch):
            yield batch.slice(first)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word, and where each text's words begin (one more entry than texts)."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_RATIO, n + 1), _powers(pow(_RATIO, -1, 1 << 64), n + 1))
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:n], out=total[1:])
    return mix((total[last] - total[first]) * down[first]), np.searchsorted(first, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, in row order.

    A text of fewer words than `width` has its whole word sequence as its only
    shingle; a text without words has none.
    """
    for _, data, offsets in text_slices(column):
        words, starts = word_hashes(data, offsets)
        full = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width if len(full) else 0):
            full += words[k : k + len(full)] * _POSITION[k]
        full = mix(full)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(full[a : b - width + 1])
            elif b > a:
                short = (words[a:b] * _POSITION[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([short]))
            else:
                yield full[:0]
