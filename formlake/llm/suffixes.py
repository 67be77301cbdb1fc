"""Enhanced suffix arrays over bytes, and the repeats that they show."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """The suffixes of several byte strings in order, with common-prefix lengths.

    ``order`` lists the places of all suffixes, and ``common[i]`` is the length that
    suffix i of that order shares with the one before it, if that is ``least`` or more,
    else 0.  Suffixes end with their string.  Ranks double their reach each round, from
    eight bytes on, until no further round can tell suffixes apart.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, least: int):
        self.data, self.offsets = data, offsets
        n = len(data)
        lengths = np.diff(offsets)
        self.left = np.repeat(offsets[1:], lengths) - np.arange(n)  # bytes up to the string's end
        key = np.zeros(n, np.uint64)
        padded = np.r_[data, np.zeros(8, np.uint8)]
        for k in range(8):
            key |= np.where(self.left > k, padded[k:n + k], 0).astype(np.uint64) << np.uint64(56 - 8 * k)
        self._key = key
        self._levels: list[tuple[int, np.ndarray]] = []
        # A zero byte and the end of the string look alike in the key; the length tells.
        order, rank, distinct = self._ranked(key, np.minimum(self.left, 8))
        reach = 8
        while n:
            self._levels.append((reach, rank))
            ahead = np.arange(n) + reach
            after = np.where(self.left > reach, rank[np.minimum(ahead, n - 1)].astype(np.int64) + 1, 0)
            order, rank, more = self._ranked(rank.astype(np.uint64) << np.uint64(32) | after.astype(np.uint64))
            if more == distinct:
                break
            distinct, reach = more, 2 * reach
        self.order = order
        self.common = self._common(least)

    @staticmethod
    def _ranked(key: np.ndarray, then: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
        order = np.argsort(key) if then is None else np.lexsort((then, key)) if (then < 8).any() else np.argsort(key)
        ranked = key[order]
        new = np.zeros(len(key), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        if then is not None:
            new[1:] |= then[order][1:] != then[order][:-1]
        rank = np.empty(len(key), np.uint32)
        rank[order] = np.cumsum(new)
        return order, rank, int(new.sum())

    def _common(self, least: int) -> np.ndarray:
        """Common prefixes of neighbours, found by descending the levels of ranks."""
        common = np.zeros(len(self.order), np.int64)
        x, y = self.order[:-1], self.order[1:]
        room = np.minimum(self.left[x], self.left[y]) if len(x) else x
        at = np.flatnonzero(room >= least)
        for reach, rank in self._levels:  # drop pairs that part before ``least``
            if reach <= least:
                at = at[(rank[x[at]] == rank[y[at]]) & (rank[x[at] + least - reach] == rank[y[at] + least - reach])]
        x, y, room = x[at], y[at], room[at]
        length = np.zeros(len(at), np.int64)
        last = len(self.data) - 1
        for reach, rank in reversed(self._levels):
            while True:  # only the longest reach can fit more than once
                same = (length + reach <= room) & (rank[np.minimum(x + length, last)] == rank[np.minimum(y + length, last)])
                length += reach * same
                if not same.any():
                    break
        for reach in (4, 2, 1):
            shift = np.uint64(64 - 8 * reach)
            same = (length + reach <= room) & (self._key[np.minimum(x + length, last)] >> shift == self._key[np.minimum(y + length, last)] >> shift)
            length += reach * same
        common[at + 1] = np.where(length >= least, length, 0)
        return common

    def maximal_repeats(self) -> list[tuple[int, int, int]]:
        """Groups (first, last, length) of neighbours in ``order`` that are maximal repeats.

        They are the nodes of the common-prefix interval tree, found by scanning the
        lengths with a stack, whose occurrences differ in the byte before them; a node
        with one such byte throughout is part of a longer repeat further left.  A group
        holds all occurrences of its repeat.
        """
        if not len(self.order):
            return []
        before = np.r_[-1, self.data[:-1].astype(np.int64)]
        before[self.offsets[:-1][np.diff(self.offsets) > 0]] = -1  # nothing before: unlike any other
        before = before[self.order]
        differs = np.r_[0, np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0))]
        linked = self.common > 0
        opens = np.flatnonzero(linked & ~np.r_[False, linked[:-1]]) - 1
        closes = np.flatnonzero(linked & ~np.r_[linked[1:], False])
        diverse = differs[closes] > differs[opens]  # else no node inside is left-diverse
        groups = []
        for first, last in zip(opens[diverse].tolist(), closes[diverse].tolist(), strict=True):
            stack = []  # (length, first) of open intervals, lengths ascending
            for place, length in enumerate([*self.common[first + 1:last + 1].tolist(), 0], first + 1):
                start = place - 1
                while stack and stack[-1][0] > length:
                    node, start = stack.pop()
                    if differs[place - 1] > differs[start]:
                        groups.append((start, place - 1, node))
                if length and (not stack or stack[-1][0] < length):
                    stack.append((length, start))
        return groups

    def covered(self) -> tuple[np.ndarray, np.ndarray]:
        """(place, length) of every suffix that begins a maximal repeat, with its longest."""
        length = np.zeros(len(self.order), np.int64)
        for first, last, size in self.maximal_repeats():
            np.maximum(length[first:last + 1], size, out=length[first:last + 1])
        found = np.flatnonzero(length)
        return self.order[found], length[found]
