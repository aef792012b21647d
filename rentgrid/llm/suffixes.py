"""Suffix arrays over numbered words, with the ranks of all dyadic blocks and a wavelet matrix on top."""

from __future__ import annotations

import numpy as np


class SuffixIndex:
    """Finds where blocks of ``2**j`` symbols occur again in a sequence whose last symbol is unique.

    ``ranks[j][i]`` numbers the block of ``2**j`` symbols at ``i`` in sorted order, equal for equal
    blocks. Doubling goes on until all suffixes differ, which gives the suffix array. Suffixes that
    begin with one block are neighbours in it.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.size = len(symbols)
        order = np.argsort(symbols, kind="stable")
        self.ranks = [self._dense(symbols, order)]
        while self.ranks[-1].max(initial=0) < self.size - 1:
            rank, half = self.ranks[-1], 1 << (len(self.ranks) - 1)
            key = rank.astype(np.int64) * (self.size + 1)
            key[:-half] += rank[half:] + 1
            order = np.argsort(key)
            self.ranks.append(self._dense(key, order))
        self.suffixes = order
        self._build_wavelets()

    @staticmethod
    def _dense(values: np.ndarray, order: np.ndarray) -> np.ndarray:
        in_order = values[order]
        rank = np.zeros(len(order), np.int32)
        rank[order[1:]] = np.cumsum(in_order[1:] != in_order[:-1])
        return rank

    def _build_wavelets(self) -> None:
        """For each bit from the highest: how many suffixes before each place have a zero there."""
        self.bits = max(1, int(self.size - 1).bit_length())
        self._zeros = []
        row = self.suffixes
        for bit in range(self.bits - 1, -1, -1):
            one = (row >> bit & 1).astype(bool)
            zeros = np.zeros(self.size + 1, np.int32)
            np.cumsum(~one, out=zeros[1:])
            self._zeros.append(zeros)
            row = np.concatenate([row[~one], row[one]])

    def successors(self, low: np.ndarray, high: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Smallest position above ``after`` among the suffixes ``low`` to ``high``, or -1."""
        a, b = low.copy(), high.copy()
        before = np.zeros(len(low), np.int64)
        bound = after + 1
        for zeros, bit in zip(self._zeros, range(self.bits - 1, -1, -1)):
            za, zb = zeros[a], zeros[b]
            one = (bound >> bit & 1).astype(bool)
            before += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = (before < high - low) & (bound < self.size)
        a, b, rank = low[found], high[found], before[found]
        value = np.zeros(len(a), np.int64)
        for zeros, bit in zip(self._zeros, range(self.bits - 1, -1, -1)):
            za, zb = zeros[a], zeros[b]
            one = rank >= zb - za
            rank = np.where(one, rank - (zb - za), rank)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        out = np.full(len(low), -1, np.int64)
        out[found] = value
        return out

    def next_occurrences(self, level: int, start: np.ndarray) -> np.ndarray:
        """Where the blocks of ``2**level`` symbols at ``start`` occur next, or -1."""
        rank = self.ranks[level]
        count = np.bincount(rank)
        high = np.cumsum(count)
        out = np.full(len(start), -1, np.int64)
        again = np.flatnonzero(count[rank[start]] > 1)
        group = rank[start[again]]
        out[again] = self.successors(high[group] - count[group], high[group], start[again])
        return out

    def stretch(self, start: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last end of the longest stretches around ``start`` that repeat after ``period``."""
        left, right = start.copy(), start.copy()
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, width = self.ranks[level], 1 << level
            other = np.minimum(right + period, self.size - 1)
            right += width * ((right + period < self.size) & (rank[np.minimum(right, self.size - 1)] == rank[other]))
            far = np.maximum(left - width, 0)
            left -= width * ((left >= width) & (rank[far] == rank[np.minimum(far + period, self.size - 1)]))
        return left, right + period
