"""FM-index and longest previous match index over a bounded block of texts encoded as word ids."""

from __future__ import annotations

import numpy as np

from feedlake.llm import arrays


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse, the rank of the suffix at each position.

    The last symbol must be unique. Uses prefix doubling, re-sorting only the groups that are still
    tied (Larsson and Sadakane, "Faster Suffix Sorting", 2007).
    """
    suffix_array = arrays.argsort_rows(symbols)
    ranks = np.empty(len(symbols), np.int64)
    rows = np.arange(len(symbols))
    positions = suffix_array
    keys = symbols[suffix_array]
    depth = 1
    while len(rows):
        group_offsets = arrays.find_run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        group_ranks = np.repeat(rows[group_offsets[:-1]], group_sizes)
        ranks[positions] = group_ranks
        tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        rows, positions = rows[tied], positions[tied]
        keys = group_ranks[tied] * len(symbols) + ranks[positions + depth]
        order = arrays.argsort_rows(keys)
        positions = positions[order]
        keys = keys[order]
        depth = 2 * depth
        suffix_array[rows] = positions
    return suffix_array, ranks


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions holding ``bits`` to their indices after a stable partition, zeros first."""
        ones_before = self.rank(positions)
        return np.where(bits, self.zeros + ones_before, positions - ones_before)


class FMIndex:
    """Counts and locates phrases (Ferragina and Manzini, "Opportunistic Data Structures", 2000).

    The Burrows-Wheeler transform is stored as a wavelet matrix, least significant bit first. This
    puts the leaves in symbol order, so one descent from row ``i`` along symbol ``c`` ends at
    ``C[c] + rank(c, i)``. The suffix array is sampled at every ``sample_rate``-th text position.
    ``symbols`` must end with the sentinel 0, which must not occur elsewhere.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        suffix_array, _ = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(symbols)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        bwt = symbols[suffix_array - 1].astype(np.uint32)
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search slices of ``symbols`` and return each one's first row and match count.

        A negative symbol represents a word that is not in the indexed block.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        missing_cumsum = arrays.lengths_to_offsets(symbols < 0)
        high[missing_cumsum[starts + lengths] > missing_cumsum[starts]] = 0
        for step in range(int(lengths.max(initial=0))):
            active = np.flatnonzero((low < high) & (step < lengths))
            if len(active) == 0:
                break
            symbol = symbols[starts[active] + lengths[active] - 1 - step]
            bounds = np.stack([low[active], high[active]])
            for level, bits in enumerate(self._levels):
                bounds = bits.descend(bounds, symbol >> level & 1)
            low[active], high[active] = bounds
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for bits in self._levels:
                rows = bits.descend(rows, bits[rows])
        return positions


class LongestPreviousMatchIndex:
    """Finds the longest phrase at a position that also starts at an earlier position.

    Of all earlier suffixes, the best match is the nearest above or below in the suffix array
    (Kärkkäinen, Kempa and Puglisi, "Linear Time Lempel-Ziv Factorization", 2013). Every text in
    ``symbols`` must end with a unique sentinel, so that matches cannot cross text boundaries.
    """

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        suffix_array, ranks = build_suffix_array(symbols)
        self._rows = ranks + 1
        # Sparse table for range minimum queries: level k holds the minimum position in the 2**k
        # rows starting at each row. Both ends are padded with a -1 sentinel.
        self._least = [np.pad(suffix_array.astype(np.int32), 1, constant_values=-1)]
        for level in range(len(symbols).bit_length()):
            range_min, width = self._least[-1], 1 << level
            shifted = np.pad(range_min[width:], (0, width), constant_values=-1)
            self._least.append(np.minimum(range_min, shifted))

    def longest(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest previous match at each position."""
        low = self._rows[positions]
        high = self._rows[positions] + 1
        for level, range_min in reversed(list(enumerate(self._least))):
            width = 1 << level
            low -= width * (range_min[np.maximum(low - width, 0)] > positions)
            high += width * (range_min[high] > positions)
        suffix_array = self._least[0]
        return np.maximum(
            self._common(positions, suffix_array[low - 1]),
            self._common(positions, suffix_array[high]),
        )

    def _common(self, positions: np.ndarray, sources: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(positions), np.int64)
        active = np.flatnonzero(sources >= 0)
        step = 0
        while len(active):
            shifted = self._symbols[step:]
            active = active[shifted[positions[active]] == shifted[sources[active]]]
            step += 1
            lengths[active] = step
        return lengths
