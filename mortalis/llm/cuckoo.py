"""Cuckoo filters over arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """A set of 16-bit marks that answers whether a hash may have been added, and can
    forget it again.

    A hash has two buckets of ``SLOTS`` marks; each follows from the other and the mark,
    so a mark can move without its hash.  All hashes of a call are handled together.
    """

    def __init__(self, expected: int = 0, data: bytes | None = None):
        if data is None:
            buckets = 1 << max(2, int(np.ceil(np.log2(max(expected, 1) / SLOTS / 0.8))))
            self.slots = np.zeros((buckets, SLOTS), np.uint16)
        else:
            self.slots = np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of these distinct hashes, made larger until all have a place."""
        expected = len(hashes)
        while not (made := cls(expected)).add(hashes):
            expected *= 2
        return made

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mark = (hashes >> np.uint64(48)).astype(np.int64) % 65_535 + 1
        return mark.astype(np.uint16), (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mark.astype(np.int64) * 0x5BD1E995 >> 7) & (len(self.slots) - 1)

    def add(self, hashes: np.ndarray) -> bool:
        """Adds distinct hashes; false if the filter is too full for all of them."""
        mark, bucket = self._places(hashes)
        draw = np.random.default_rng(1)
        for _ in range(MAX_KICKS):
            for _ in range(2):
                at, first = np.unique(bucket, return_index=True)
                free = self.slots[at] == 0
                some = free.any(1)
                self.slots[at[some], free[some].argmax(1)] = mark[first[some]]
                left = np.ones(len(mark), bool)
                left[first[some]] = False
                mark, bucket = mark[left], bucket[left]
                if not len(mark):
                    return True
                bucket = self._other(bucket, mark)
            at, first = np.unique(bucket, return_index=True)
            slot = draw.integers(0, SLOTS, len(at))
            moved = self.slots[at, slot]
            self.slots[at, slot] = mark[first]
            mark[first], bucket[first] = moved, np.where(moved > 0, self._other(at, moved), at)
            mark, bucket = mark[mark > 0], bucket[mark > 0]
        return not len(mark)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, bucket = self._places(hashes)
        return ((self.slots[bucket] == mark[:, None]) | (self.slots[self._other(bucket, mark)] == mark[:, None])).any(1)

    def remove(self, hashes: np.ndarray) -> np.ndarray:
        """Forgets hashes that were added; tells which were found."""
        mark, bucket = self._places(hashes)
        found = np.zeros(len(hashes), bool)
        for i, (m, b) in enumerate(zip(mark, bucket)):
            for at in (b, self._other(b, m)):
                slot = np.flatnonzero(self.slots[at] == m)
                if len(slot):
                    self.slots[at, slot[0]], found[i] = 0, True
                    break
        return found
