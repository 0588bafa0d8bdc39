"""Benchmark decontamination with an FM-index per shard of training text.

Each task indexes a few megabytes of documents at a time and runs a backward search for the
benchmark windows (word n-grams), so the corpus is never shuffled. Words are matched exactly after
lowercasing A-Z; non-alphanumeric ASCII characters act as delimiters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import arrays
from feedlake.llm.suffixes import FMIndex
from feedlake.llm.words import (
    NON_PUNCTUATION_MASK,
    SPANS_TYPE,
    TokenizedTexts,
    text_batches,
)
from feedlake.operators.broadcast import broadcast_if_small
from feedlake.session import cut_lineage

SHARD_BYTES = 1 << 21
OVERLAP_SCHEMA = (
    f"doc_id long, n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>"
)

END_OF_SHARD, END_OF_TEXT, FIRST_WORD = 0, 1, 2


def compute_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    threshold_percent: int = 5,
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Compute overlaps between ``documents(doc_id, text)`` and ``benchmark(item_id, text)``.

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter.
    A hit is a document word covered by a match of any window. Each output row has ``n_words``,
    ``n_hit``, the merged ``spans`` of hits, the matched ``item_ids`` (as sorted strings), and
    ``contaminated``: true if the document has hits and they make up at least ``threshold_percent``
    of its words.

    Null and empty texts have no words. Items with a null id produce hits but are omitted from
    ``item_ids``, and duplicate ids are listed once. Duplicate documents each produce a row; other
    columns are ignored. The benchmark is broadcast in blocks of about ``block_bytes``, with one
    pass over the documents per block.
    """
    documents = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.filter(F.col("text").isNotNull()).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))

    def broadcast_block(block_id: int) -> Broadcast:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        return documents.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(block.toArrow(), window_size)
        )

    if num_blocks == 1:
        overlaps = documents.mapInArrow(
            partial(_search_shards, broadcast_block(0)), OVERLAP_SCHEMA
        )
    else:
        overlaps = _search_blocks_sequentially(
            documents, map(broadcast_block, range(num_blocks))
        )
    meets_threshold = 100 * F.col("n_hit") >= threshold_percent * F.col("n_words")
    return overlaps.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": (F.col("n_hit") > 0) & meets_threshold,
        }
    )


def drop_contaminated(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is flagged as contaminated, using a null-safe anti join."""
    flagged_ids = cut_lineage(overlaps.filter("contaminated").select("doc_id"))
    join_condition = documents["doc_id"].eqNullSafe(flagged_ids["doc_id"])
    return documents.join(
        broadcast_if_small(flagged_ids, flagged_ids.count()),
        join_condition,
        "left_anti",
    )


def remove_spans(documents: DataFrame) -> DataFrame:
    """Remove the words covered by ``spans`` (from :func:`compute_overlaps`) from each ``text``.

    Documents are retained; only the benchmark passages are removed. Null spans remove nothing.
    """

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = []
        for rows in text_batches(texts, SHARD_BYTES):
            words = TokenizedTexts.of(texts[rows], NON_PUNCTUATION_MASK)
            offsets = words.offsets[pc.list_parent_indices(spans[rows]).to_numpy()]
            starts, ends = (
                offsets + bound.to_numpy() for bound in spans[rows].flatten().flatten()
            )
            chunks.append(
                words.cut(texts[rows], arrays.spans_to_mask(starts, ends, len(words)))
            )
        return pa.concat_arrays(chunks)

    return documents.withColumn("text", remove_spans_udf("text", "spans"))


class _BenchmarkIndex:
    """Inverted index from distinct benchmark windows to the items that contain them."""

    def __init__(self, items: pa.Table, window_size: int):
        words = TokenizedTexts.of(items["text"], NON_PUNCTUATION_MASK, lower=True)
        self.item_ids = items["item_id"].combine_chunks()
        self.words, self.vocabulary = words.encoded()
        windows_per_item = np.minimum(
            words.counts, np.maximum(words.counts - window_size + 1, 1)
        )
        item_idx = np.repeat(np.arange(len(items)), windows_per_item)
        starts = arrays.concat_ranges(words.offsets[:-1], windows_per_item)
        lengths = np.minimum(words.counts, window_size)[item_idx]
        word_columns = [
            self.words[starts + np.minimum(i, lengths - 1)] for i in range(window_size)
        ]
        unique_idx, window_ids = arrays.factorize_rows(lengths, *word_columns)
        self.starts = starts[unique_idx]
        self.lengths = lengths[unique_idx]
        self._items = item_idx[arrays.argsort_rows(window_ids)]
        self._item_offsets = arrays.lengths_to_offsets(np.bincount(window_ids))

    def items_by_text(
        self, text_idx: np.ndarray, window_ids: np.ndarray, num_texts: int
    ) -> pa.Array:
        """Return, for each of ``num_texts`` texts, the ids of items with a matching window."""
        unique_idx, _ = arrays.factorize_rows(text_idx, window_ids)
        text_idx = text_idx[unique_idx]
        window_ids = window_ids[unique_idx]
        item_counts = (
            self._item_offsets[window_ids + 1] - self._item_offsets[window_ids]
        )
        item_idx = self._items[
            arrays.concat_ranges(self._item_offsets[window_ids], item_counts)
        ]
        text_idx = np.repeat(text_idx, item_counts)
        unique_idx, _ = arrays.factorize_rows(text_idx, item_idx)
        offsets = np.searchsorted(
            text_idx[unique_idx], np.arange(num_texts + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, self.item_ids.take(item_idx[unique_idx])
        )


def _search_shards(
    windows: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_batches(batch["text"], SHARD_BYTES):
            yield _search_shard(batch[rows], windows.value)


def _search_shard(shard: pa.RecordBatch, windows: _BenchmarkIndex) -> pa.RecordBatch:
    words = TokenizedTexts.of(shard["text"], NON_PUNCTUATION_MASK, lower=True)
    word_ids, vocabulary = words.encoded()
    symbols = np.insert(word_ids + FIRST_WORD, words.offsets[1:], END_OF_TEXT)
    index = FMIndex(np.append(symbols, END_OF_SHARD))

    symbol_map = pc.add(
        pc.index_in(windows.vocabulary, vocabulary), FIRST_WORD
    ).fill_null(-1)
    rows, counts = index.search(
        symbol_map.to_numpy()[windows.words], windows.starts, windows.lengths
    )
    positions = index.locate(arrays.concat_ranges(rows, counts))
    window_ids = np.repeat(np.arange(len(counts)), counts)
    text_idx = (
        np.searchsorted(words.offsets + np.arange(len(shard) + 1), positions, "right")
        - 1
    )
    starts = positions - text_idx
    hit_mask = arrays.spans_to_mask(
        starts, starts + windows.lengths[window_ids], len(words)
    )
    overlap_columns = {
        "n_words": words.counts,
        "n_hit": arrays.row_sums(hit_mask, words.offsets),
        "spans": words.spans(hit_mask),
        "item_ids": windows.items_by_text(text_idx, window_ids, len(shard)),
    }
    key_columns = {name: shard[name] for name in shard.column_names if name != "text"}
    return pa.record_batch(key_columns | overlap_columns)


def _search_blocks_sequentially(
    documents: DataFrame, blocks: Iterator[Broadcast]
) -> DataFrame:
    """Search for one benchmark block at a time, then merge the results per document."""
    keyed_df = documents.select(F.xxhash64("text").alias("version"), "doc_id", "text")
    block_results = []
    for windows in blocks:
        overlaps = keyed_df.mapInArrow(
            partial(_search_shards, windows), f"version long, {OVERLAP_SCHEMA}"
        )
        block_results.append(cut_lineage(overlaps))
        windows.destroy()

    def merge_span(acc, span):
        last = F.try_element_at(acc, F.lit(-1))
        merged = F.array(last.withField("end", F.greatest(last["end"], span["end"])))
        return F.when(
            span["start"] <= last["end"],
            F.concat(F.slice(acc, 1, F.size(acc) - 1), merged),
        ).otherwise(F.array_append(acc, span))

    spans = F.sort_array(F.flatten(F.collect_set("spans")))
    return (
        reduce(DataFrame.union, block_results)
        .groupBy("doc_id", "version", "n_words")
        .agg(
            F.aggregate(spans, F.array().cast(SPANS_TYPE), merge_span).alias("spans"),
            F.flatten(F.collect_set("item_ids")).alias("item_ids"),
            (F.count("*") / len(block_results)).cast("int").alias("copies"),
        )
        .select(
            F.explode(F.array_repeat("doc_id", F.col("copies"))).alias("doc_id"),
            "n_words",
            F.expr(
                "aggregate(spans, 0L, (hit, span) -> hit + span.end - span.start) AS n_hit"
            ),
            "spans",
            "item_ids",
        )
    )
