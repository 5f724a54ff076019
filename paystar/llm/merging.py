"""Byte-pair merges applied to many sequences at once.

Symbols of all sequences lie in one array with the number of each symbol's sequence. In
every round each unfinished sequence merges its lowest-ranked adjacent pair, at all its
places, and finished sequences leave the array. So the number of rounds follows the
longest sequence, and the work in a round is a few array operations.
"""

from __future__ import annotations

import numpy as np

_NONE = np.iinfo(np.int64).max


class PairRanks:
    """Which adjacent symbols merge, at what rank, and into which symbol.

    Pairs whose ranks are listed in ``shared_ranks`` belong to several different merges.
    Of these, only the leftmost pair of a sequence merges in a round, so that ties go left.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray,
                 n_symbols: int, shared_ranks: np.ndarray | None = None):
        self.n_symbols = n_symbols
        key = left.astype(np.int64) * n_symbols + right
        order = np.argsort(key)
        self.key, self.rank, self.merged = key[order], rank[order].astype(np.int64), merged[order]
        self.shared = np.unique(shared_ranks) if shared_ranks is not None else np.zeros(0, np.int64)

    def _lookup(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the pair that starts at each symbol, and its place in the table."""
        key = symbols[:-1].astype(np.int64) * self.n_symbols + symbols[1:]
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        fits = (self.key[at] == key) & (owner[:-1] == owner[1:])
        return np.append(np.where(fits, self.rank[at], _NONE), _NONE), np.append(at, 0)

    def merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols that are left after all merges, and their owners, which must come in ascending order."""
        done_symbols, done_owner = [], []
        while len(symbols):
            rank, at = self._lookup(symbols, owner)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            length = np.diff(np.append(first, len(symbols)))
            best = np.minimum.reduceat(rank, first)
            open_ = np.repeat(best != _NONE, length)
            if not open_.all():
                done_symbols.append(symbols[~open_])
                done_owner.append(owner[~open_])
                symbols, owner, rank, at = (x[open_] for x in (symbols, owner, rank, at))
                if not len(symbols):
                    break
                length, best = length[best != _NONE], best[best != _NONE]
            hits = np.flatnonzero(rank == np.repeat(best, length))
            if len(self.shared):
                tied = np.isin(rank[hits], self.shared)
                again = np.append(False, owner[hits[1:]] == owner[hits[:-1]])
                hits = hits[~(tied & again)]
            # of overlapping pairs, as in x x x, every second one merges
            run = np.flatnonzero(np.append(True, np.diff(hits) != 1))
            place = np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))
            hits = hits[place % 2 == 0]
            symbols = symbols.copy()
            symbols[hits] = self.merged[at[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        if not done_owner:
            return symbols, owner
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]
