"""An FM-index (Ferragina and Manzini, 2000) over the word ids of one shard, with vectorized phrase queries."""

from __future__ import annotations

import numpy as np

from lanetally.llm.words import expand_run_indices

SUFFIX_SAMPLE_INTERVAL = 16

# Sentinels in a query phrase: a word missing from the shard's vocabulary, and right-padding for shorter phrases.
ABSENT, PADDING = -1, -2


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        popcounts = np.bitwise_count(self.blocks).astype(np.int64)
        self.ones_before = np.cumsum(popcounts) - popcounts

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & np.uint64(1) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.blocks[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A level-wise wavelet tree (Claude and Navarro, 2012) that branches on the least significant bit first.

    This puts the leaves in symbol order. Mapping a position down to a symbol's leaf therefore gives the number of
    smaller symbols plus the symbol's rank before that position, which is one backward search step (LF mapping).
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_right = symbols & (1 << level) != 0
            left_symbols = symbols.compress(~is_right)
            self.levels.append((RankBitVector(is_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_right)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` down to the leaves of ``symbols``, which default to the symbols at those positions."""
        for level, (bits, left_size) in enumerate(self.levels):
            is_right = (
                bits[positions] if symbols is None else symbols & (1 << level) != 0
            )
            ones = bits.rank(positions)
            positions = np.where(is_right, left_size + ones, positions - ones)
        return positions


class FmIndex:
    """A phrase index over a sequence of positive integers. Stores neither the sequence nor its full suffix array."""

    def __init__(self, sequence: np.ndarray):
        terminated = np.append(sequence, 0).astype(np.int32)
        suffixes = build_suffix_array(terminated)
        self.size = len(terminated)
        self.preceding = WaveletTree(terminated[suffixes - 1])
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def locate(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and start position of each suffix in ``ranges``."""
        range_idx, offset = expand_run_indices(ranges[1] - ranges[0])
        return range_idx, self._starts(ranges[0][range_idx] + offset)

    def search_backward(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the ``phrases`` that occur in the sequence, and the suffix array range of each."""
        active_rows = np.flatnonzero((phrases != ABSENT).all(axis=1))
        ranges = np.repeat([[0], [self.size]], len(active_rows), axis=1)
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[active_rows, column]
            ranges = np.where(
                symbols == PADDING, ranges, self.preceding.sorted_rank(ranges, symbols)
            )
            has_match = ranges[0] < ranges[1]
            active_rows = active_rows[has_match]
            ranges = ranges[:, has_match]
        return active_rows, ranges

    def _starts(self, rows: np.ndarray) -> np.ndarray:
        """Recover each suffix's start position by stepping back through the sequence to a sampled position."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled[rows]
            starts[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = self.preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts


def build_suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence terminated by a unique 0, by prefix doubling (Larsson and Sadakane, 2007).

    The first pass compares as many symbols as fit into one integer. For natural language this leaves few suffixes
    tied, and later passes sort only those.
    """
    size = len(sequence)
    symbol_bits = max(1, int(sequence.max()).bit_length())
    prefix_length = 63 // symbol_bits
    keys = np.zeros(size, np.int64)
    for offset in range(min(prefix_length, size)):
        keys <<= symbol_bits
        keys[: size - offset] |= sequence[offset:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        keys, starts = keys[order], suffixes[tied[order]]
        suffixes[tied] = starts
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[starts] = np.maximum.accumulate(tied * is_group_start[:-1])
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * size + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffixes
