"""A compressed full-text index over word ids: Burrows-Wheeler transform in a
wavelet matrix, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np

#: Ids below this are the end of the text and the separator; words start here.
SEPARATOR, FIRST_WORD = 1, 2


def prefix_order(text: np.ndarray, length: int | None = None, known: tuple[np.ndarray, int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first `length` ids (all ids if None), by
    prefix doubling, and the rank of each position in it; equal beginnings have
    equal ranks. `known` gives ranks for a shorter length to start from."""
    n = len(text)
    rank, covered = known or (np.unique(text, return_inverse=True)[1].astype(np.int64), 1)
    while True:
        step = min(covered, length - covered) if length else covered
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        covered += step
        if covered == length or covered >= n or rank[order[-1]] == n - 1:
            return order, rank


class FMIndex:
    """Index of one shard's ids (each at least SEPARATOR)."""

    def __init__(self, ids: np.ndarray, sample: int = 16, match: int | None = None):
        """With `match`, rows are only ordered as far as matches of that many
        ids need; `groups` numbers the rows that share their first `match` ids
        and `order` holds their positions. Rows can then not be located."""
        text = np.append(ids, 0).astype(np.int64)
        self.size = len(text)
        if match:
            ranks = prefix_order(text, match)[1]
            order = prefix_order(text, match + 1, (ranks, match))[0]
            self.order, self.groups = order, ranks[order]
        else:
            order = prefix_order(text)[0]
        self._before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self._levels = max(1, int(text.max()).bit_length())
        self._build(text[order - 1])
        sampled = order % sample == 0
        self._sampled, self._positions = sampled, order[sampled]
        self._nth = np.cumsum(sampled) - 1

    def _build(self, symbols: np.ndarray) -> None:
        self._bits, self._ones, self._zeros = [], [], []
        for level in reversed(range(self._levels)):
            bit = (symbols >> level) & 1
            packed = np.packbits(bit.astype(np.uint8), bitorder="little")
            words = np.concatenate((packed, np.zeros(16 - len(packed) % 8, np.uint8))).view(np.uint64)
            self._bits.append(words)
            self._ones.append(np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64))))
            self._zeros.append(len(symbols) - int(bit.sum()))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))
        self._starts = np.zeros(len(self._before) - 1, np.int64)
        self._starts = self._rank(np.arange(len(self._starts)), self._starts)

    def _rank_ones(self, level: int, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones[level][block] + np.bitwise_count(self._bits[level][block] & below)

    def _rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level in range(self._levels):
            ones = self._rank_ones(level, at)
            at = np.where((symbols >> (self._levels - 1 - level)) & 1, self._zeros[level] + ones, at - ones)
        return at - self._starts[symbols]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of each pattern with one more symbol in front."""
        first, m = self._before[symbols], len(symbols)
        ranks = self._rank(np.concatenate((symbols, symbols)), np.concatenate((low, high)))
        return first + ranks[:m], first + ranks[m:]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of each row of a 2-D array of patterns."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        alive = np.flatnonzero((patterns < len(self._starts)).all(axis=1))
        high[np.setdiff1d(np.arange(len(patterns)), alive)] = 0
        for column in reversed(range(patterns.shape[1])):
            low[alive], high[alive] = self.extend(patterns[alive, column], low[alive], high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: step back to the next sampled suffix."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_rows = np.flatnonzero(~self._sampled[rows])
        while len(open_rows):
            at = rows[open_rows]
            symbols = np.zeros(len(at), np.int64)
            place = at
            for level in range(self._levels):
                bit = (self._bits[level][place >> 6] >> (place & 63).astype(np.uint64)).astype(np.int64) & 1
                ones = self._rank_ones(level, place)
                place = np.where(bit, self._zeros[level] + ones, place - ones)
                symbols = symbols << 1 | bit
            rows[open_rows] = self._before[symbols] + place - self._starts[symbols]
            steps[open_rows] += 1
            open_rows = open_rows[~self._sampled[rows[open_rows]]]
        return self._positions[self._nth[rows]] + steps
