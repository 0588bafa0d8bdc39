"""Substring deduplication using relative Lempel-Ziv parsing.

Parsing every document against every block of the corpus would take quadratic time, so text is first
shuffled to the only block where it can match:

1. A window's *anchor* (its minimizer) is the minimum hash of the shorter n-grams inside it, so equal
   windows have equal anchors. Consecutive windows with the same anchor form a *passage*.
2. Passages whose anchor occurs once cannot be duplicates. The rest are sorted by anchor, then by
   corpus position, and split into *reference blocks*.
3. Each block is indexed by a suffix array, and each passage is greedily factorized against the
   preceding text in its block (Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression",
   2010). Factors at least one window long are duplicates. Windows that cross a factor boundary are
   checked separately.

Matching within a block compares the actual words, so anchor collisions only affect performance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.llm import arrays
from feedlake.llm.exchange import (
    MESSAGE_SCHEMA,
    SHARD_BYTES,
    ShardExchange,
    ShardedDataFrame,
    get_global_key_counts,
    unpack_messages,
)
from feedlake.llm.suffixes import LongestPreviousMatchIndex
from feedlake.llm.words import SPANS_TYPE, TokenizedTexts, text_batches

PASSAGE_SCHEMA = (
    "anchor long, doc_id long, shard long, start long, length long, words binary"
)
BLOCK_BYTES = 1 << 20
PASSAGES_PER_BATCH = 1 << 15
MAX_DOC_ID = np.iinfo(np.int64).max


def find_duplicate_substrings(
    documents: DataFrame,
    window: int = 20,
    skew_threshold: int = 4096,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find duplicate spans of at least ``window`` words in ``documents(doc_id, text)``.

    A window is a duplicate if the same words also start earlier, either under a smaller ``doc_id``
    or in the same text. Words are split on ASCII whitespace and compared without normalization.
    Each output row has ``doc_id``, ``n_words``, ``n_removed``, the duplicate ``spans``, the ``text``
    with those spans removed, and all other input columns, regardless of name, in the struct
    ``others``.

    A null text has no words and stays null. Rows with equal ids are ordered deterministically and
    null ids sort last, so one copy of every window is always kept. To limit skew, the windows of an
    anchor that occurs more than ``skew_threshold`` times are distributed across all blocks. The
    threshold does not affect the results.
    """
    extra_columns = [
        name for name in documents.columns if name.lower() not in ("doc_id", "text")
    ]
    others = (
        F.struct(*map(_quote_identifier, extra_columns))
        if extra_columns
        else F.lit(None).cast("struct<none: int>")
    )
    input_df = documents.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        others.alias("others"),
    ).toDF("doc_id", "text", "others")
    shards = ShardedDataFrame.deal(input_df, "text", shard_bytes)
    splitter = _AnchorSplitter(window, skew_threshold, shards.key_bits)

    repeated_anchors = shards.repeated_keys(splitter.anchors)
    duplicates = (
        shards.each_with(repeated_anchors, splitter.passages, PASSAGE_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "shard", "start")
        .mapInArrow(partial(_find_duplicate_spans, shards.post, window), MESSAGE_SCHEMA)
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text string"
    )
    schema = StructType.fromDDL(schema).add(
        "others", shards.rows.schema["others"].dataType
    )
    return shards.each_with(duplicates, _remove_duplicate_spans, schema)


def remove_duplicate_substrings(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove duplicate spans from each ``text`` and drop documents that are entirely duplicated."""
    deduplicated_df = find_duplicate_substrings(documents, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = [
        (
            F.col(name)
            if name.lower() in ("doc_id", "text")
            else F.col("others")[name].alias(name)
        )
        for name in documents.columns
    ]
    return deduplicated_df.select(columns)


def find_duplicate_windows(
    symbols: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the start positions of windows that also occur earlier in the block."""
    n_texts = len(offsets) - 1
    index = LongestPreviousMatchIndex(
        np.insert(symbols + n_texts, offsets[1:], np.arange(n_texts))
    )
    ends = offsets[1:] + np.arange(n_texts)
    cursor = offsets[:-1] + np.arange(n_texts)
    last_start = ends - window
    is_duplicate = np.zeros(len(symbols) + n_texts, bool)
    boundary_windows = [np.empty(0, np.int64)]
    while (unparsed := cursor <= last_start).any():
        cursor = cursor[unparsed]
        last_start = last_start[unparsed]
        factor_length = index.longest(cursor)
        n_contained = np.maximum(factor_length - window + 1, 0)
        is_duplicate[arrays.concat_ranges(cursor, n_contained)] = True
        first_crossing = cursor + np.maximum(n_contained, 1)
        cursor = cursor + np.maximum(factor_length, 1)
        boundary_windows.append(
            arrays.concat_ranges(
                first_crossing, np.minimum(cursor, last_start + 1) - first_crossing
            )
        )
    boundary_windows = np.concatenate(boundary_windows)
    is_duplicate[boundary_windows] = index.longest(boundary_windows) >= window
    return np.delete(is_duplicate, ends)


@dataclass(frozen=True)
class _AnchorSplitter:
    """Splits a shard into passages. Positions are word offsets from the start of the shard."""

    window: int
    crowd: int
    key_bits: int

    def anchors(self, rows: pa.Table) -> np.ndarray:
        """Return each passage's anchor, twice if the passage may contain internal duplicates."""
        words = TokenizedTexts.of(rows["text"])
        anchors, _, _, has_repeated_ngram = self._runs(words, words.hashes())
        return np.repeat(anchors, 1 + has_repeated_ngram)

    def passages(
        self, shard: int, rows: pa.Table, repeated_anchors: pa.Table
    ) -> pa.Table:
        """Return candidate passages. Later copies within the shard have an empty ``words`` value."""
        rows = _sort_documents(rows)
        words = TokenizedTexts.of(rows["text"])
        hashes = words.hashes()
        anchor, start, n_windows, _ = self._runs(words, hashes)
        count = get_global_key_counts(repeated_anchors, anchor)
        keep_whole = (count > 1) & (count <= self.crowd)
        is_skewed = count > self.crowd

        hashes = arrays.sliding_reduce(hashes, self.window, arrays.chain)
        skewed_starts = arrays.concat_ranges(start[is_skewed], n_windows[is_skewed])
        anchor = np.concatenate([anchor[keep_whole], hashes[skewed_starts]])
        start = np.concatenate([start[keep_whole], skewed_starts])
        n_windows = np.concatenate([n_windows[keep_whole], np.ones_like(skewed_starts)])
        # A passage has at most 2 * window words, so its first and last windows cover it.
        content_hash = arrays.chain(hashes[start], hashes[start + n_windows - 1])
        first_indices, group_ids = arrays.factorize_rows(content_hash, n_windows)
        is_first = first_indices[group_ids] == np.arange(len(start))
        anchor[~is_first] = arrays.mix64(start[~is_first] + (shard << 32))

        doc_ids = rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        length = n_windows + self.window - 1
        return pa.table(
            {
                "anchor": anchor.view(np.int64),
                "doc_id": doc_ids[np.searchsorted(words.offsets, start, "right") - 1],
                "shard": np.full(len(start), shard),
                "start": start,
                "length": length,
                "words": pa.chunked_array(
                    _serialize_passages(words, start, length * is_first), pa.binary()
                ),
            }
        )

    def _runs(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each passage's anchor, start position, window count and repeated n-gram flag."""
        ngram_size = max(1, 2 * self.window // 5)
        ngrams_per_window = self.window - ngram_size + 1
        starts = words.window_starts(self.window)
        ngram_hashes = arrays.sliding_reduce(hashes, ngram_size, arrays.chain)
        minimizers = arrays.sliding_reduce(ngram_hashes, ngrams_per_window, np.minimum)[
            starts
        ]
        run_offsets = arrays.find_run_offsets(
            minimizers, arrays.offsets_to_row_indices(words.offsets)[starts]
        )
        # Split long runs, since periodic text can keep the same anchor indefinitely.
        n_splits = -(-np.diff(run_offsets) // ngrams_per_window)
        first_windows = np.repeat(
            run_offsets[:-1], n_splits
        ) + ngrams_per_window * arrays.concat_ranges(0, n_splits)
        anchors = arrays.mix64(minimizers[first_windows]) >> (64 - self.key_bits)
        is_repeated = np.zeros(len(ngram_hashes), bool)
        for period in range(1, ngrams_per_window):
            is_repeated[:-period] |= ngram_hashes[:-period] == ngram_hashes[period:]
        offsets = np.append(first_windows, len(starts))
        has_repeated_ngram = arrays.row_sums(is_repeated[starts], offsets) > 0
        return anchors, starts[first_windows], np.diff(offsets), has_repeated_ngram


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _serialize_passages(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[pa.Array]:
    word_bytes = words.spellings()
    for batch_start in range(0, len(starts), PASSAGES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + PASSAGES_PER_BATCH)
        batch_words = word_bytes.take(
            arrays.concat_ranges(starts[batch_slice], lengths[batch_slice])
        )
        offsets = arrays.lengths_to_offsets(lengths[batch_slice]).astype(np.int32)
        yield pc.binary_join(pa.ListArray.from_arrays(offsets, batch_words), b" ")


def _find_duplicate_spans(
    post: ShardExchange, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse sorted passages block by block, and send the duplicate spans back to their shards.

    If an anchor continues into the next block, its passages that contain the first occurrence of a
    window are carried over.
    """
    carryover = []
    for batch in batches:
        for row_slice in text_batches(batch["words"], BLOCK_BYTES):
            block = pa.concat_batches([*carryover, batch[row_slice]])
            anchor, shard, start, length = (
                block[name].to_numpy()
                for name in ("anchor", "shard", "start", "length")
            )
            words = TokenizedTexts.of(block["words"])
            is_duplicate = find_duplicate_windows(
                words.encoded()[0], words.offsets, window
            )
            has_new_window = (
                arrays.row_sums(is_duplicate, words.offsets) <= words.counts - window
            )
            carryover = [block.filter(has_new_window & (anchor == anchor[-1]))]

            spans = words.spans(is_duplicate)
            passage_indices = pc.list_parent_indices(spans).to_numpy()
            span_start, span_end = (
                bound.to_numpy() for bound in spans.flatten().flatten()
            )
            is_local_duplicate = words.counts == 0
            yield from post.pack(
                np.concatenate([shard[passage_indices], shard[is_local_duplicate]]),
                np.concatenate(
                    [span_end - span_start + window - 1, length[is_local_duplicate]]
                ),
                np.concatenate(
                    [start[passage_indices] + span_start, start[is_local_duplicate]]
                ),
            ).to_batches()


def _remove_duplicate_spans(_: int, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
    rows = _sort_documents(rows)
    words = TokenizedTexts.of(rows["text"])
    lengths, starts = unpack_messages(duplicates, 2)
    is_duplicate = arrays.spans_to_mask(starts, starts + lengths, len(words))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_removed": arrays.row_sums(is_duplicate, words.offsets),
            "spans": words.spans(is_duplicate),
            "text": words.cut(rows["text"], is_duplicate),
            "others": rows["others"],
        }
    )
