"""Words of whole text columns as 64-bit numbers, computed a column slice at a time.

A word is a run of bytes other than space and the control characters tab to
carriage return. Operators that compare texts work on these numbers: they are
the same on every worker and for every batch size, and numpy handles millions
at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = np.arange(1, 257, dtype=np.uint64)
_LOWER = _EXACT.copy()
_LOWER[65:91] += np.uint64(32)

_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _power_table(kind: str, factor: int, size: int) -> np.ndarray:
    """factor ** 0 .. factor ** (size - 1) modulo 2 ** 64, kept for the next call."""
    table = _powers[kind]
    if len(table) < size:
        table = np.full(max(size, _BLOCK_BYTES), factor, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) <= 4 * _BLOCK_BYTES:
            _powers[kind] = table
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them can pick a bucket."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the named text column of each holds about SLICE_BYTES."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset + 1 : sizes.offset + 1 + len(sizes)]
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else ends[0] - len(sizes[0].as_buffer())
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column in a row, and where each text starts (one more at the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and each text's first word (one more at the end)."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    starts = inside[edges[:-1]]
    first, end = edges[:-1][starts], edges[1:][starts]
    return first, end, np.searchsorted(first, offsets)


def word_numbers(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each word of a text column, and each text's first word (one more at the end).

    With ``lower``, A-Z count as a-z. Null and empty texts have no words.
    """
    data, offsets = text_bytes(texts)
    first, end, bounds = word_spans(data, offsets)
    values = _LOWER if lower else _EXACT
    out = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(end, first[at] + _BLOCK_BYTES, "right")))
        start, size = first[at], end[to - 1] - first[at]
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[start : start + size]] * _power_table("base", _BASE, size), out=sums[1:])
        out[at:to] = sums[end[at:to] - start] - sums[first[at:to] - start]
        out[at:to] *= _power_table("inverse", _INVERSE, size)[first[at:to] - start]
        at = to
    return mix(out), bounds


def text_of_word(bounds: np.ndarray) -> np.ndarray:
    """The index of its text for every word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def window_numbers(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for every run of ``size`` words within one text, and the index of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    text = text_of_word(bounds)
    first = np.flatnonzero(text[:n] == text[size - 1 :])
    sums = np.zeros(n, np.uint64)
    for k in range(size):
        sums += words[k : k + n] * np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
    return mix(sums[first]), first
