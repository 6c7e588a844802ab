"""A full-text index over a sequence of small integers: suffix order, Burrows-Wheeler transform, wavelet ranks.

All steps work on whole arrays, and a search runs for all patterns at once.
"""

from __future__ import annotations

import numpy as np

#: Every so many positions of the text one suffix position is kept; the others are reached by stepping back.
SAMPLING = 8


def suffix_order(text: np.ndarray, symbols: int) -> np.ndarray:
    """Start positions of all suffixes in sorted order.  The last symbol must be a 0 that occurs nowhere else.

    Suffixes are first ordered by as many symbols as fit in 62 bits.  Then the sorted depth doubles, each time
    only for the suffixes that are still tied.
    """
    size = len(text)
    bits = max(1, int(symbols - 1).bit_length())
    depth = min(max(1, 62 // bits), size)
    padded = np.concatenate([text, np.zeros(depth, text.dtype)]).astype(np.int64)
    keys = np.zeros(size, np.int64)
    for k in range(depth):
        keys = (keys << bits) | padded[k : k + size]
    order = np.argsort(keys)
    ranked = keys[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    while not fresh.all():
        tied = np.flatnonzero(~fresh | ~np.concatenate([fresh[1:], [True]]))
        own = order[tied]
        group, after = rank[own], rank[np.minimum(own + depth, size)]
        by = np.lexsort((after, group)) if size >= 1 << 31 else np.argsort(group * (size + 2) + after + 1)
        own, group, after = own[by], group[by], after[by]
        order[tied] = own
        fresh[tied] = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        rank[own] = np.maximum.accumulate(np.where(fresh[tied], tied, 0))
        depth *= 2
    return order


class FMIndex:
    """Searches a text of symbols 0 to ``symbols`` - 1; symbol 0 ends the text and occurs nowhere else."""

    def __init__(self, text: np.ndarray, symbols: int) -> None:
        order = suffix_order(text, symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.last = text[order - 1]
        sampled = order % SAMPLING == 0
        self.sampled = np.concatenate([[0], np.cumsum(sampled, dtype=np.int32)])
        self.positions = order[sampled]
        self.levels: list[tuple[int, np.ndarray, int]] = []
        row = self.last
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (row >> bit) & 1
            zeros = len(row) - int(ones.sum())
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]).astype(np.int32), zeros))
            chosen = ones.astype(bool)
            row = np.concatenate([row[~chosen], row[chosen]])

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``upto`` symbols of the transform."""
        low, high = np.zeros_like(upto), upto
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            ones_low, ones_high = ones[low], ones[high]
            low = np.where(one, zeros + ones_low, low - ones_low)
            high = np.where(one, zeros + ones_high, high - ones_high)
        return high - low

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of the suffixes that begin with each pattern, by extending matches from the right.

        Row i of ``patterns`` holds a pattern's symbols in its first ``lengths[i]`` places.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        for step in range(int(lengths.max(initial=0))):
            live = np.flatnonzero((lengths > step) & (high > low))
            symbol = patterns[live, lengths[live] - 1 - step]
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back through the text until a sampled position is met."""
        found = np.empty(len(rows), np.int64)
        waiting, at = np.arange(len(rows)), rows
        for steps in range(SAMPLING):
            index = self.sampled[at]
            here = self.sampled[at + 1] > index
            found[waiting[here]] = self.positions[index[here]] + steps
            waiting, at = waiting[~here], at[~here]
            if not len(waiting):
                break
            symbol = self.last[at]
            at = self.before[symbol] + self.rank(symbol, at)
        return found
