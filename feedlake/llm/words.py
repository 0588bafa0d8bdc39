"""Vectorized tokenization of text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm import arrays

# Lookup tables for two tokenization rules, marking the bytes that can be part of a word.
NON_WHITESPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
NON_PUNCTUATION_MASK = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)

# Zero-based word positions within a text. The end is exclusive.
SPANS_TYPE = "array<struct<start: long, end: long>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_batches(
    texts: pa.Array, max_bytes: int, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Slice a column into batches small enough to process in memory, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return arrays.batches_by_weight(
        np.maximum(sizes, -(-max_bytes // max_rows)), max_bytes
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across texts. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at word ``offsets[t]`` and at byte
    ``text_offsets[t]``. The last byte of each text is a space appended as a separator.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NON_WHITESPACE_MASK, lower: bool = False
    ) -> TokenizedTexts:
        """Tokenize into maximal runs of bytes in ``alphabet``. ``lower`` lowercases A-Z only."""
        # Workers are reused, and numpy cannot use memory that Arrow's pool retains from earlier work.
        pa.default_memory_pool().release_unused()
        text_bytes, text_offsets = arrays.from_binary(texts, np.uint8)
        content = np.insert(text_bytes, text_offsets[1:], ord(" ")).tobytes()
        content = (content.lower() if lower else content) + b" " * 8
        text_offsets = text_offsets + np.arange(len(text_offsets))
        is_word_byte = np.frombuffer(b"\0" + content.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            np.frombuffer(content, np.uint8), text_offsets, starts, ends, offsets
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        heads = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = arrays.mix64(heads) + lengths.view(np.uint64) * arrays.GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * arrays.concat_ranges(1, tail_counts)
        tails = blocks[self.starts[word_indices] + byte_offsets]
        tails &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        tails = arrays.chain(arrays.mix64(tails), byte_offsets.view(np.uint64))
        hashes[long_words] += arrays.row_sums(
            tails, arrays.lengths_to_offsets(tail_counts)
        )
        return hashes

    def spellings(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the words at ``word_indices``, or of all words by default."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        word_indices = np.arange(len(self)) if word_indices is None else word_indices
        return arrays.to_binary(self.data, boundaries).take(2 * word_indices)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their vocabulary indices and the vocabulary."""
        encoded = self.spellings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def spans(self, word_mask: np.ndarray) -> pa.Array:
        """Return each text's maximal runs of words in ``word_mask`` as a :data:`SPANS_TYPE` column."""
        text_indices, run_starts, run_ends = self._marked_runs(word_mask)
        bounds = [
            run_starts - self.offsets[text_indices],
            run_ends - self.offsets[text_indices],
        ]
        offsets = np.searchsorted(text_indices, np.arange(len(self.offsets))).astype(
            np.int32
        )
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(offsets, spans)

    def cut(self, texts: pa.Array, word_mask: np.ndarray) -> pa.Array:
        """Remove the words in ``word_mask`` and their trailing separators, preserving nulls."""
        text_bytes, offsets = arrays.from_binary(texts, np.uint8)
        text_indices, run_starts, run_ends = self._marked_runs(word_mask)
        next_starts = np.append(self.starts, len(self.data))[run_ends] - text_indices
        byte_starts = self.starts[run_starts] - text_indices
        byte_ends = np.minimum(next_starts, offsets[text_indices + 1])
        lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(text_bytes),
        )
        retained_bytes = text_bytes[
            np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        ]
        offset_shifts = arrays.lengths_to_offsets(
            arrays.sum_by_group(text_indices, byte_ends - byte_starts, len(texts))
        )
        filtered_texts = arrays.to_binary(retained_bytes, offsets - offset_shifts).view(
            pa.string()
        )
        return pc.if_else(texts.is_valid(), filtered_texts, None)

    def _marked_runs(
        self, word_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_indices = np.flatnonzero(word_mask)
        text_indices = np.searchsorted(self.offsets, word_indices, "right") - 1
        run_offsets = arrays.find_run_offsets(
            text_indices, word_indices - np.arange(len(word_indices))
        )
        return (
            text_indices[run_offsets[:-1]],
            word_indices[run_offsets[:-1]],
            word_indices[run_offsets[1:] - 1] + 1,
        )
