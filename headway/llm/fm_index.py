"""FM-index over word numbers: backward search through wavelet-matrix ranks, positions from sampled suffixes.

Many phrases are searched at once; each step is a few NumPy operations over all of them.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling. Every separator (0) is a symbol of its own, lower than all words."""
    n = len(symbols)
    zero = symbols == 0
    rank = np.where(zero, np.cumsum(zero) - 1, symbols.astype(np.int64) + zero.sum())
    step = 1
    while True:
        behind = np.zeros(n, np.int64)
        if step < n:
            behind[:-step] = rank[step:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + behind
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[order[-1]] == n - 1:
            return order
        rank, step = new, 2 * step


class FmIndex:
    def __init__(self, symbols: np.ndarray, n_symbols: int, sample_step: int = 16):
        """`symbols`: words from 1 to `n_symbols` with separators 0, the last one a separator."""
        order = suffix_order(symbols)
        last = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols + 1))])
        self.levels: list[tuple[np.ndarray, int]] = []
        row = last
        self.depth = int(n_symbols).bit_length()
        for level in range(self.depth - 1, -1, -1):
            bit = (row >> level) & 1
            ones = np.concatenate([[0], np.cumsum(bit)])
            self.levels.append((ones, len(row) - int(ones[-1])))
            row = np.concatenate([row[bit == 0], row[bit == 1]])
        self.origin = self._descend(np.arange(n_symbols + 1), np.zeros(n_symbols + 1, np.int64))
        # A walk to a sampled suffix never passes a separator: what follows one is sampled too.
        sampled = (order % sample_step == 0) | (last == 0)
        self.sampled, self.sample_number, self.samples = sampled, np.cumsum(sampled) - 1, order[sampled]

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, (ones, zeros) in zip(range(self.depth - 1, -1, -1), self.levels, strict=True):
            at = np.where((symbol >> level) & 1, zeros + ones[at], at - ones[at])
        return at

    def _step_back(self, rows: np.ndarray) -> np.ndarray:
        """Row of the suffix that starts one word earlier."""
        symbol, at = np.zeros(len(rows), np.int64), rows
        for ones, zeros in self.levels:
            bit = ones[at + 1] - ones[at]
            symbol, at = 2 * symbol + bit, np.where(bit, zeros + ones[at], at - ones[at])
        return self.before[symbol] + at - self.origin[symbol]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that start with each phrase (one per row, unused places at its end)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.before[-1])
        for place in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((place < lengths) & (low < high))
            symbol = phrases[live, place]
            for edge in (low, high):
                edge[live] = self.before[symbol] + self._descend(symbol, edge[live]) - self.origin[symbol]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in these rows."""
        rows, steps, found = rows.copy(), 0, np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            done = self.sampled[rows[open_]]
            found[open_[done]] = self.samples[self.sample_number[rows[open_[done]]]] + steps
            open_ = open_[~done]
            rows[open_] = self._step_back(rows[open_])
            steps += 1
        return found
