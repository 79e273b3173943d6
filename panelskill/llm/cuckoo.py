"""Cuckoo filter over digests, with deletion and resizing."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SLOTS = 4
MAX_MOVES = 200
FILLED = 0.9


class CuckooFilter:
    """Set of digests that may report one it does not hold, but never misses one it does.

    A digest leaves a 16-bit fingerprint in one of two groups of four slots;
    either group follows from the other and the fingerprint, so fingerprints
    can move without their digest.  A full filter is rebuilt at twice its size
    from the stored digests.  Where those are not at hand it reports every
    digest from then on, until it is built anew.
    """

    def __init__(self, expected: int = 64):
        self._clear(expected)

    def _clear(self, expected: int) -> None:
        groups = 16
        while groups * SLOTS * FILLED < expected:
            groups *= 2
        self.groups: list[list[int]] = [[] for _ in range(groups)]
        self.mask = groups - 1
        self.saturated = False

    @classmethod
    def from_bytes(cls, stored: bytes) -> CuckooFilter:
        """The filter that :meth:`to_bytes` stored."""
        found = cls()
        found.saturated = not stored
        if stored:
            slots = np.frombuffer(stored, "<u2").reshape(-1, SLOTS)
            found.groups = [[mark for mark in group if mark] for group in slots.tolist()]
            found.mask = len(found.groups) - 1
        return found

    def to_bytes(self) -> bytes:
        """Two bytes for each slot; nothing for a filter that has to be built anew."""
        if self.saturated:
            return b""
        return np.array([group + [0] * (SLOTS - len(group)) for group in self.groups], "<u2").tobytes()

    def has_room(self, digests: int) -> bool:
        """Whether so many more digests fit."""
        held = sum(map(len, self.groups))
        return not self.saturated and held + digests <= FILLED * SLOTS * len(self.groups)

    def _place(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[-2:], "little") or 1
        first = int.from_bytes(digest[-10:-2], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, group: int, mark: int) -> int:
        return (group ^ (mark * 0x5BD1E995)) & self.mask

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._place(digest)
        return self.saturated or mark in self.groups[first] or mark in self.groups[second]

    def _try(self, digest: bytes) -> bool:
        mark, first, second = self._place(digest)
        for group in (first, second):
            if len(self.groups[group]) < SLOTS:
                self.groups[group].append(mark)
                return True
        group = first
        for move in range(MAX_MOVES):
            slots = self.groups[group]
            mark, slots[move % SLOTS] = slots[move % SLOTS], mark
            group = self._other(group, mark)
            if len(self.groups[group]) < SLOTS:
                self.groups[group].append(mark)
                return True
        return False

    def insert(self, digest: bytes, stored: Iterable[bytes] | None) -> None:
        """Add ``digest``; on overflow rebuild from ``stored``, which already holds it."""
        if self.saturated or self._try(digest):
            return
        if stored is None:
            self.saturated = True
            return
        keys = list(stored)
        size = 2 * SLOTS * len(self.groups)
        while True:
            self._clear(size)
            if all(self._try(key) for key in keys):
                return
            size *= 2

    def delete(self, digest: bytes) -> None:
        """Remove a digest that was inserted before."""
        if self.saturated:
            return
        mark, first, second = self._place(digest)
        (self.groups[first] if mark in self.groups[first] else self.groups[second]).remove(mark)
