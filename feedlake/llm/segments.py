"""Shingle sets and signatures for exact set similarity joins. Similar sets always share a signature.

Sets are grouped by size into *bands*, and all sets in a band partition the shingle universe into
the same segments. Two similar sets differ in at most ``H`` shingles. If a probing set allocates 0,
1 or 2 units to each segment, for a total of ``H + 1``, then by the pigeonhole principle some
segment differs by less than its allocation: it is equal in both sets, or equal after one deletion
(Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedlake.llm import arrays
from feedlake.llm.words import TokenizedTexts

# Stored document frequencies are capped at this value. Empty subsets rank as even more frequent.
MAX_FREQUENCY = np.iinfo(np.uint16).max
UBIQUITOUS_FREQUENCY = MAX_FREQUENCY + 1


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct word shingles."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build shingles of ``width`` lowercased words. A shorter non-empty text is one shingle."""
        words = TokenizedTexts.of(texts, lower=True)
        lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        padded = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], lengths - words.counts), 0
        )
        counts = np.maximum(lengths - width + 1, 0)
        starts = arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], counts)
        hashes = arrays.sliding_reduce(padded, width, arrays.chain)[starts]
        offsets = arrays.lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_indices = arrays.find_run_offsets(
            hashes, arrays.offsets_to_row_indices(offsets)
        )[:-1]
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit fingerprint of each set."""
        halves = [
            arrays.row_sums(h, self.offsets)
            for h in (self.hashes, arrays.mix64(self.hashes))
        ]
        return arrays.to_binary(
            np.column_stack(halves).ravel(), 2 * np.arange(len(self.offsets))
        )


@dataclass(frozen=True)
class Signatures:
    """Inverted index entries: posting list ``key``, ``owner`` set index and a ``probes`` flag."""

    key: np.ndarray
    owner: np.ndarray
    probes: np.ndarray

    @classmethod
    def of(
        cls, sets: ShingleSets, frequency: np.ndarray, threshold_pct: int
    ) -> Signatures:
        """Build each set's index entries in its own band and its probes for sets no larger than it.

        ``frequency`` is an upper bound on each shingle's document frequency. It is used to estimate
        probe costs and to prune subsets with a shingle that occurs in no other document.
        """
        lower_bounds = band_lower_bounds(int(sets.sizes.max(initial=1)), threshold_pct)
        band = np.searchsorted(lower_bounds, sets.sizes, "right") - 1
        own_band = _Segments(sets, frequency, lower_bounds[band + 1] - 1, threshold_pct)
        previous_band = _Segments(
            sets, frequency, lower_bounds[band] - 1, threshold_pct
        )
        index_entries = [
            own_band.subsets(True),
            _to_deletion_neighbour_entries(own_band.deletions(True)),
        ]
        key, owner = map(
            np.concatenate,
            zip(*index_entries, *own_band.probes(), *previous_band.probes()),
        )
        return cls(
            key,
            owner,
            np.arange(len(key)) >= sum(len(keys) for keys, _ in index_entries),
        )


def band_lower_bounds(max_size: int, threshold_pct: int) -> np.ndarray:
    """Return each band's minimum set size. Similar sets fall in the same or adjacent bands."""
    lower_bounds = [1]
    while lower_bounds[-1] <= max_size:
        lower_bounds.append(lower_bounds[-1] * 100 // threshold_pct + 1)
    return np.array(lower_bounds)


def is_similar(
    overlap: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Check whether Jaccard similarity is at least ``threshold_pct``, using integer arithmetic."""
    return 100 * overlap >= threshold_pct * (left_size + right_size - overlap)


def _to_deletion_neighbour_entries(
    entries: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Invert the key bits so one-deletion neighbours and whole subsets use separate posting lists."""
    return ~entries[0], entries[1]


class _Segments:
    """Partitions each set into the segments of a band, identified by its maximum set size."""

    def __init__(
        self,
        sets: ShingleSets,
        frequency: np.ndarray,
        band_max_size: np.ndarray,
        threshold_pct: int,
    ):
        max_match_size = np.minimum(sets.sizes, band_max_size)
        max_distance = (
            (sets.sizes + max_match_size)
            * (100 - threshold_pct)
            // (100 + threshold_pct)
        )
        self._budget = np.where(
            100 * max_match_size >= threshold_pct * sets.sizes, max_distance + 1, 0
        )
        self._counts = band_max_size * (100 - threshold_pct) // threshold_pct + 1
        first_segment = arrays.lengths_to_offsets(self._counts)
        self._owner = arrays.offsets_to_row_indices(first_segment)

        set_ids = arrays.offsets_to_row_indices(sets.offsets)
        segment_ids = (
            first_segment[set_ids]
            + (sets.hashes >> 1).view(np.int64) % self._counts[set_ids]
        )
        frequency_order = arrays.argsort_rows(
            segment_ids * UBIQUITOUS_FREQUENCY + frequency
        )
        self._segment = segment_ids[frequency_order]
        self._shingles = sets.hashes[frequency_order]
        self._sizes = np.bincount(segment_ids, minlength=len(self._owner))
        self._offsets = arrays.lengths_to_offsets(self._sizes)

        index_in_set = arrays.concat_ranges(0, self._counts).view(np.uint64)
        segment_salt = arrays.chain(
            band_max_size[self._owner].astype(np.uint64), index_in_set
        )
        self._keys = segment_salt + arrays.row_sums(self._shingles, self._offsets)
        # The frequency of a subset's rarest shingle bounds the number of sets that can match it.
        # If that shingle is deleted, the second rarest gives the bound.
        sorted_freqs = np.pad(frequency[frequency_order].astype(np.int64), (0, 2))
        self._rarest = np.where(
            self._sizes > 0, sorted_freqs[self._offsets[:-1]], UBIQUITOUS_FREQUENCY
        )
        self._next_rarest = np.where(
            self._sizes > 1, sorted_freqs[self._offsets[:-1] + 1], UBIQUITOUS_FREQUENCY
        )

    def subsets(self, mask: np.ndarray | bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and owner of each selected segment's subset, if it can match another."""
        mask = mask & (self._rarest > 1)
        return self._keys[mask], self._owner[mask]

    def deletions(self, mask: np.ndarray | bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and owners of the selected segments' matchable one-deletion neighbours."""
        deletable = (mask & (self._rarest > 1))[self._segment]
        deletable[
            self._offsets[:-1][mask & (self._next_rarest > 1) & (self._sizes > 0)]
        ] = True
        segment_ids = self._segment[deletable]
        return (
            self._keys[segment_ids] - self._shingles[deletable],
            self._owner[segment_ids],
        )

    def probes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return probe entries, allocating each set's budget to minimize the number of candidates.

        A segment's second unit never costs less than its first, so greedily taking the cheapest
        units is optimal. Ties are broken in favour of first units, then larger segments.
        """
        cost = np.concatenate([2 * self._rarest, 2 * self._next_rarest + 1])
        size_tiebreaker = np.tile(15 - np.minimum(self._sizes, 15), 2)
        sorted_units = arrays.argsort_rows(
            np.tile(self._owner, 2), 16 * cost + size_tiebreaker
        )
        selected = sorted_units[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(2 * self._counts)[:-1], self._budget
            )
        ]
        allocation = np.bincount(
            selected % max(1, len(self._keys)), minlength=len(self._keys)
        )
        return [
            self.subsets(allocation >= 1),
            self.deletions(allocation == 2),
            _to_deletion_neighbour_entries(self.subsets(allocation == 2)),
        ]
