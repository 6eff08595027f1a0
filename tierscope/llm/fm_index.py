"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000), with batched phrase search."""

from __future__ import annotations

import numpy as np


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & lower_mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout: all nodes of a level share one bit vector.

    Levels split on the least significant bit first, so the leaves are sorted. A traversal for symbol
    ``c`` from position ``i`` therefore ends at the count of smaller symbols plus the rank of ``c`` at ``i``.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to its leaf position for the given symbol, defaulting to the symbol stored there."""
        for bit, level in enumerate(self._levels):
            goes_right = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(goes_right, level.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase index over a sequence of positive symbols that stores neither the sequence nor its full suffix array.

    A *row* is a suffix's index in sorted order. Only every ``sample_rate``-th position is stored.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        self._n_rows = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        is_sampled = suffixes % sample_rate == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and occurrence count for each phrase ``symbols[end - length : end]``.

        Uses backward search, stopping at each phrase's first mismatch. Symbols missing from the
        indexed sequence must be passed as negative values, and phrases containing them are skipped.
        """
        n_missing_before = np.append(0, np.cumsum(symbols < 0))
        active = np.flatnonzero(
            n_missing_before[ends] == n_missing_before[ends - lengths]
        )
        rows = np.zeros((2, len(ends)), np.int64)
        rows[1, active] = self._n_rows
        for step in range(1, int(lengths.max(initial=0)) + 1):
            rows[:, active] = self._preceding.descend(
                rows[:, active], symbols[ends[active] - step]
            )
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > step)
            ]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``symbols`` must end with a 0 sentinel and contain no other 0."""
    n = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(n, np.int64)
    for shift in range(prefix_length):
        keys = (keys << symbol_bits) | padded[shift : shift + n]

    order = np.empty(n, np.int64)
    rank = np.empty(n, np.int64)
    rows = suffixes = np.arange(n)
    while len(rows):
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        suffixes = suffixes[sort_indices]
        order[rows] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], rows, 0))
        # Re-sort only the suffixes that are still tied, which are rare in natural-language text.
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * n + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
