"""Texts as NumPy arrays: words, their hashes and hashes of word windows, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


class Words(NamedTuple):
    """Byte range and row of every word, in text order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` and the offset of every row in them; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most`` bytes each; a longer row stands alone, whole."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, side="right")) - 1)
        yield low, min(high, rows)
        low = min(high, rows)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    up, down = np.full(size, BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``size`` of each."""
    return _powers(1 << max(16, int(size).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class RangeHash:
    """64-bit hashes of any ranges of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def table(members: bytes) -> np.ndarray:
    """Lookup by byte value: is it one of ``members``?"""
    found = np.zeros(256, bool)
    found[list(members)] = True
    return found


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    return fold[data]


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    inside = ~table(SPACES)[data]
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, none)
    filled = np.flatnonzero(np.diff(offsets))
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[filled]] = False
    after[offsets[filled + 1] - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(offsets, start, side="right") - 1)


def windows(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First index and hash of every ``size`` consecutive values that lie in one row."""
    first = np.arange(max(0, len(hashes) - size + 1))
    first = first[row[first] == row[first + size - 1]] if len(first) else first
    return first, RangeHash(hashes).of(first, first + size)


def covered_ranges(start: np.ndarray, end: np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in one of the given ranges."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0


def covered(first: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window of ``size`` starting at one of ``first``."""
    return covered_ranges(first, first + size, total)


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of ``values`` occur in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    at[at == len(ordered)] = 0
    return ordered[at] == values


def repeated(values: np.ndarray) -> np.ndarray:
    """Which of ``values`` occur more than once."""
    order = np.argsort(values)
    ranked = values[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(values), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice


def joined_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """The given words of each row joined by one space."""
    more = np.flatnonzero(row[1:] == row[:-1])
    text = data.copy()
    text[end[more]] = 32
    stop = end.copy()
    stop[more] += 1
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, stop, -1)
    lengths = np.bincount(row, stop - start, minlength=rows).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(rows, pa.py_buffer(offsets.tobytes()), pa.py_buffer(text[np.cumsum(change[:-1]) > 0].tobytes()))
