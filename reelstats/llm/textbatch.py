"""Vectorised scanning of text columns: words, lines and their 64-bit hashes.

A word is a run of characters other than space and U+0009 to U+000D. These separators
are single bytes in UTF-8, so words are found on the raw bytes of a whole Arrow batch
at once, without one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

#: Scanning takes up to a hundred times a slice's size for positions and hashes.
SLICE_BYTES = 1 << 20
LONG_SPAN = 4096

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_TAIL = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


class Spans(NamedTuple):
    """Half-open byte ranges and the row each belongs to, in reading order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


class Texts(NamedTuple):
    """The bytes of some rows' texts; row ``i`` covers ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of rows of about ``limit`` bytes, in order.

    NULL counts as empty text. A single longer text forms its own run.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def lower_ascii(texts: Texts) -> Texts:
    """The same texts with A-Z lower-cased; other characters stay as they are."""
    upper = (texts.data >= 65) & (texts.data <= 90)
    return Texts(texts.data + upper * np.uint8(32), texts.offsets)


def words(texts: Texts, part_of_word: np.ndarray = ~_SPACE) -> Spans:
    """Runs of bytes that ``part_of_word`` (a table of 256 flags) marks, within each row."""
    inside = part_of_word[texts.data]
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[texts.offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1] if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) & ~edge[1:] if len(inside) else inside
    start = np.flatnonzero(inside & ~before)
    return Spans(start, np.flatnonzero(inside & ~after) + 1,
                 np.searchsorted(texts.offsets, start, "right") - 1)


def lines(texts: Texts) -> Spans:
    """Lines as split at newlines; an empty text has one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    row = np.searchsorted(texts.offsets, breaks, "right") - 1
    every = np.arange(texts.rows)
    start = np.concatenate((texts.offsets[:-1], breaks + 1))
    end = np.concatenate((breaks, texts.offsets[1:]))
    start_row, end_row = np.concatenate((every, row)), np.concatenate((row, every))
    return Spans(start[np.lexsort((start, start_row))], end[np.lexsort((end, end_row))],
                 np.sort(start_row))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(32))) * _M2
    values = (values ^ (values >> np.uint64(29))) * _M1
    return values ^ (values >> np.uint64(32))


def combine(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """An order-dependent hash of two hashes."""
    return mix(left * _M1 + right + _M2)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, eight bytes a step for all ranges at once."""
    length = end - start
    out = mix(length.astype(np.uint64) + _M1)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    for i in np.flatnonzero(length > LONG_SPAN):
        out[i] = xxhash.xxh3_64_intdigest(data[start[i]:end[i]].tobytes())
    live = np.flatnonzero((length > 0) & (length <= LONG_SPAN))
    at = 0
    while len(live):
        rest = length[live] - at
        chunk = eight[start[live] + at] & _TAIL[np.minimum(rest, 8)]
        out[live] = combine(out[live], chunk)
        at += 8
        live = live[rest > 8]
    return out


def windows(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the index of each first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(row[:count] == row[size - 1:])
    out = hashes[first]
    for k in range(1, size):
        out = combine(out, hashes[first + k])
    return out, first


def per_row(texts: Texts, row: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Count entries, or sum their weights, for each row."""
    return np.bincount(row, weights, minlength=texts.rows).astype(np.int64)


def characters(data: np.ndarray) -> np.ndarray:
    """For each byte boundary, the code points before it."""
    return np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
