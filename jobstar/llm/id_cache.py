"""Token ids of distinct text parts, kept between the tasks of a worker process."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

import numpy as np

#: Distinct parts that a worker remembers before it starts anew.
REMEMBERED = 3_000_000
#: Bytes of text looked up at a time; new parts are sorted in once per slice.
CACHED_SLICE = 2 << 20


class IdCache:
    """Encodes each distinct part once; ``fixed`` ids are kept at the start of the pool."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], fixed: Sequence[int] = ()):
        self.encode, self.fixed = encode, np.array(fixed, np.uint32)
        self.clear()

    def clear(self) -> None:
        self.keys, self.at, self.size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.pool = self.fixed

    def places(self, keys: np.ndarray, part: Callable[[int], str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each part lie in the pool, and how many there are. ``part(i)`` is the text behind ``keys[i]``."""
        distinct, first, back = np.unique(keys, return_index=True, return_inverse=True)
        slot = np.searchsorted(self.keys, distinct)
        known = slot < len(self.keys)
        known[known] = self.keys[slot[known]] == distinct[known]
        fresh = np.flatnonzero(~known)
        if len(fresh):
            if len(self.keys) and len(self.keys) + len(fresh) > REMEMBERED:
                self.clear()
                return self.places(keys, part)
            ids = self.encode([part(i) for i in first[fresh]])
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            starts = len(self.pool) + np.cumsum(sizes) - sizes
            self.pool = np.concatenate([self.pool, np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(sizes.sum()))])
            where = slot[fresh]
            self.keys, self.at, self.size = (np.insert(old, where, new) for old, new in
                                             ((self.keys, distinct[fresh]), (self.at, starts), (self.size, sizes)))
            slot = np.searchsorted(self.keys, distinct)
        return self.at[slot][back], self.size[slot][back]

    def ids(self, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The ids at the given places, one after another."""
        return gathered(self.pool, at, size)


def gathered(pool: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``size[i]`` values of ``pool`` from ``at[i]`` on, for all ``i`` in order."""
    total = np.cumsum(size)
    return pool[np.arange(total[-1] if len(total) else 0) - np.repeat(total - size - at, size)]
