"""Pack document chunks into training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest chunks that fit. Its shortest chunk is then
replaced by two unpacked chunks if that leaves less unused space (Friesen and Langston, "Analysis of
a Compound Bin Packing Algorithm", 1991).
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import arrays
from feedlake.operators.broadcast import broadcast_if_small
from feedlake.session import cut_lineage


def pack_chunks(
    chunks: DataFrame, capacity: int = 1024, pool_size: int = 100_000
) -> DataFrame:
    """Assign each row of ``chunks`` a ``sequence_id`` and an ``offset`` based on its ``length``.

    Chunks that fill a whole sequence are never shuffled. The rest are hash-partitioned into pools
    of about ``pool_size`` rows, holding only ids and lengths, and each pool is packed independently.

    Every row is assigned exactly once, including duplicates. Ties on length follow stored order.
    A null length counts as 0, and a length above ``capacity`` raises ``ValueError``. Other columns
    are preserved.
    """
    length = F.greatest(F.col("length").cast("long"), F.lit(0))
    # Each chunk starts in its own sequence, so the initial sequence id doubles as a chunk id.
    indexed_df = cut_lineage(
        chunks.drop("offset").withColumn("sequence_id", F.monotonically_increasing_id())
    )
    short_count, max_length = indexed_df.agg(
        F.count_if(length < capacity), F.max(length)
    ).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens fits no sequence of {capacity}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("sequence_id")
        head_indices, offsets = best_two_fit(pool["length"].to_numpy(), capacity)
        chunk_ids = pool["sequence_id"]
        return pa.table(
            {
                "own": chunk_ids,
                "sequence_id": chunk_ids.take(head_indices),
                "offset": offsets,
            }
        )

    short_df = indexed_df.filter(length < capacity)
    pool_id = F.pmod(
        F.xxhash64("sequence_id"), F.lit(max(1, math.ceil(short_count / pool_size)))
    )
    assignments = (
        short_df.select(pool_id.alias("pool"), "sequence_id", length.alias("length"))
        .groupBy("pool")
        .applyInArrow(pack_pool, "own long, sequence_id long, offset long")
    )
    packed_df = short_df.alias("short").join(
        broadcast_if_small(assignments, short_count).alias("place"),
        F.col("short.sequence_id") == F.col("place.own"),
    )
    packed_df = packed_df.drop(F.col("short.sequence_id"), F.col("place.own"))
    full_df = indexed_df.filter(length == capacity).withColumn(
        "offset", F.lit(0).cast("long")
    )
    return packed_df.unionByName(full_df)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark the chunk boundaries, where a trainer resets attention and position ids.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), chunks)
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each chunk, the index of its sequence's first chunk and its own offset.

    Only the count of each length matters, so a packing pattern is computed once and reused while
    enough chunks remain. Empty chunks are assigned to the longest chunk's sequence.
    """
    sorted_indices = arrays.argsort_rows(lengths)
    counts = np.bincount(lengths, minlength=capacity + 1)
    bucket_ends = np.cumsum(counts)
    head_indices = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    counts[0] = 0
    while counts.any():
        pattern, replaced_size = _fill_sequence(counts.copy(), capacity)
        required = Counter(pattern)
        repeats = min(
            (counts[size] - (size == replaced_size)) // required[size]
            for size in required
        )
        offset, first_chunks = 0, None
        for size in pattern:
            selected = sorted_indices[bucket_ends[size] - counts[size] :][:repeats]
            first_chunks = selected if first_chunks is None else first_chunks
            head_indices[selected], offsets[selected] = first_chunks, offset
            counts[size] -= repeats
            offset += size
    head_indices[lengths == 0] = head_indices[sorted_indices[-1:]]
    return head_indices, offsets


def _fill_sequence(counts: np.ndarray, capacity: int) -> tuple[list[int], int | None]:
    """Return the next sequence's lengths and any length replaced by a pair. Mutates ``counts``."""
    available = np.flatnonzero(counts).tolist()
    pattern = []
    free_space = capacity
    while num_fitting := bisect_right(available, free_space):
        size = available.pop(num_fitting - 1)
        num_chunks = int(min(counts[size], free_space // size))
        pattern += [size] * num_chunks
        counts[size] -= num_chunks
        free_space -= num_chunks * size
    if free_space == 0 or len(pattern) == 1:
        return pattern, None

    # Reserve chunks shorter than a sixth of the capacity for gaps that nothing else fits.
    candidates = np.flatnonzero(counts[: free_space + pattern[-1]])
    candidates = candidates[6 * candidates >= capacity]
    pair_indices = (
        np.searchsorted(candidates, free_space + pattern[-1] - candidates, "right") - 1
    )
    pair_indices = np.minimum(
        pair_indices, np.arange(len(candidates)) - (counts[candidates] < 2)
    )
    pair_sums = np.where(pair_indices >= 0, candidates + candidates[pair_indices], 0)
    if pair_sums.max(initial=0) <= pattern[-1]:
        return pattern, None
    best = pair_sums.argmax()
    return [
        *pattern[:-1],
        int(candidates[best]),
        int(candidates[pair_indices[best]]),
    ], pattern[-1]
