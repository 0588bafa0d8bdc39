"""Corpus sharding and a compact shuffle for exchanging integer records between shards.

With one row per word, word-level operators would shuffle many times the size of the corpus.
Instead, documents are partitioned once into shards of a few megabytes. All records from one shard
to another form one compressed *message*, a ``(shard, data)`` row that Spark shuffles and groups.

Every hash key has a *home* shard, which aggregates the key's records from all shards and sends the
result back. Shards pre-aggregate to one record per key, so frequent keys do not cause skew.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm import arrays
from feedlake.operators.broadcast import broadcast_if_small
from feedlake.session import cut_lineage

MESSAGE_SCHEMA = "shard long, data binary"
SHARD_BYTES = 8_000_000
ROW_OVERHEAD = 64

# A small corpus is still split into up to this many shards, for parallelism.
SMALL_SHARDS, SMALL_SHARD_BYTES = 24, 500_000

# Above this many shards, each message would hold few records, so messages are combined and routed
# through multiple shuffle stages, each with at most this fan-out.
FAN_OUT = 1024
RELAY_BATCH_BYTES = 1 << 22

# A message starts with its record count. A count of 0 marks a blob message, and is followed by the
# destination shard and an opaque payload.
BLOB_HEADER_FORMAT = "<Iq"
ZERO_COUNT_HEADER = bytes(4)


@dataclass(frozen=True)
class ShardExchange:
    """Serializes and routes messages between ``shards`` shards."""

    shards: int
    fan_out: int = FAN_OUT

    def home(self, keys: np.ndarray, bits: int = 64) -> np.ndarray:
        """Range-partition uniform ``bits``-bit keys into home shards, preserving key order."""
        high_bits = keys.astype(np.uint64) << (64 - bits) >> 32
        return (high_bits * np.uint64(self.shards) >> 32).view(np.int64)

    def pack(self, destinations: np.ndarray, *columns: np.ndarray | int) -> pa.Table:
        """Pack records into messages by destination shard. A scalar acts as a constant column.

        Records for one shard stay together and in order. The first column is delta-encoded, so it
        should be sorted in ascending order.
        """
        return _pack_messages(
            destinations // self._spans()[0], [*columns, destinations]
        )

    def seal(self, destination: int, content: bytes) -> pa.Table:
        """Wrap ``content`` in a blob message for one shard. See :func:`extract_blobs`."""
        blob = struct.pack(BLOB_HEADER_FORMAT, 0, destination) + content
        return pa.table({"shard": [destination // self._spans()[0]], "data": [blob]})

    def gather(
        self, messages: DataFrame, func: Callable, schema: str = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Call ``func(shard, messages)`` for each shard that receives messages."""
        return apply_per_shard(self.deliver(messages), func, schema)

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Route newly packed messages through every shuffle stage except the final ``groupBy``."""
        for span in self._spans()[1:]:
            rebalanced = messages.hint("rebalance", "shard").sortWithinPartitions(
                "shard"
            )
            messages = rebalanced.mapInArrow(
                partial(_relay_messages, span), MESSAGE_SCHEMA
            )
        return messages

    def _spans(self) -> list[int]:
        """Return the number of shards that share a routing key at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


@dataclass(frozen=True)
class ShardedDataFrame:
    """A DataFrame with a ``shard`` column. All passes over it in one plan reuse a single shuffle."""

    rows: DataFrame
    post: ShardExchange
    size: int

    @classmethod
    def deal(
        cls, rows: DataFrame, content: str, shard_bytes: int = SHARD_BYTES
    ) -> ShardedDataFrame:
        """Hash-partition rows by ``doc_id`` and ``content``, whose byte size sets the shard count.

        Duplicate rows always hash to the same shard. Duplicates that would fill over a quarter of a
        shard are partitioned by row position instead, and materialized so that task retries see the
        same assignment.
        """
        key = F.xxhash64("doc_id", content)
        row_bytes = F.coalesce(F.octet_length(content), F.lit(0)) + ROW_OVERHEAD
        is_hot_key = (F.count("*") > 1) & (F.sum(row_bytes) > shard_bytes // 4)
        key_stats = rows.groupBy(key.alias("_key"))
        key_stats = key_stats.agg(
            F.sum(row_bytes).alias("bytes"), is_hot_key.alias("is_crowd")
        )
        total_bytes, num_hot_keys = key_stats.agg(
            F.expr("coalesce(sum(bytes), 1)"), F.count_if("is_crowd")
        ).first()
        num_shards = max(
            math.ceil(total_bytes / shard_bytes),
            min(SMALL_SHARDS, total_bytes // SMALL_SHARD_BYTES),
        )
        sharded = rows.withColumn("shard", F.pmod(key, F.lit(num_shards)))
        if num_hot_keys:
            hot_keys = broadcast_if_small(
                cut_lineage(key_stats.filter("is_crowd").select("_key")), num_hot_keys
            )
            unskewed, skewed = (
                sharded.join(hot_keys, key == hot_keys["_key"], how)
                for how in ("anti", "semi")
            )
            shard_by_position = F.pmod(
                F.xxhash64(F.monotonically_increasing_id()), F.lit(num_shards)
            )
            sharded = unskewed.union(
                cut_lineage(skewed.withColumn("shard", shard_by_position))
            )
        return cls(sharded, ShardExchange(num_shards, FAN_OUT), total_bytes)

    @property
    def key_bits(self) -> int:
        """Hash width in bits that keeps the collision rate of the corpus's words below 0.1%."""
        return min(63, self.size.bit_length() + 8)

    def each(self, func: Callable, schema: str = MESSAGE_SCHEMA) -> DataFrame:
        """Call ``func(shard, rows)`` for each shard."""
        return apply_per_shard(self.rows, func, schema)

    def each_with(
        self, messages: DataFrame, func: Callable, schema=MESSAGE_SCHEMA
    ) -> DataFrame:
        """Call ``func(shard, rows, messages)`` for each shard, with the messages sent to it."""
        return cogroup_shards(self.rows, self.post.deliver(messages), func, schema)

    def repeated_keys(self, keys_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Return messages listing each shard's keys that occur more than once in the corpus.

        ``keys_of`` returns a shard's keys, each :attr:`key_bits` bits wide. See
        :func:`get_global_key_counts`.
        """
        partial_counts = self.each(
            partial(_emit_key_counts, self.post, self.key_bits, keys_of)
        )
        return self.post.gather(
            partial_counts, partial(_emit_duplicate_counts, self.post)
        )


def apply_per_shard(
    rows: DataFrame, func: Callable, schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Call ``func(shard, shard_rows)`` for each shard."""
    return rows.groupBy("shard").applyInArrow(
        lambda key, table: func(key[0].as_py(), table), schema
    )


def cogroup_shards(
    left: DataFrame, right: DataFrame, func: Callable, schema=MESSAGE_SCHEMA
) -> DataFrame:
    """Call ``func(shard, left_rows, right_rows)`` for each shard present on either side."""
    cogrouped = left.groupBy("shard").cogroup(
        right.toDF(*right.columns).groupBy("shard")
    )
    return cogrouped.applyInArrow(
        lambda key, lhs, rhs: func(key[0].as_py(), lhs, rhs), schema
    )


def total(rows: DataFrame) -> Column:
    """Return a struct with the sum of each column of ``rows``, as a scalar subquery."""
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in rows.columns]
    return rows.agg(F.struct(*sums)).scalar()


def get_global_key_counts(messages: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Look up each key's corpus-wide count in :meth:`ShardedDataFrame.repeated_keys` messages."""
    duplicate_keys, counts = unpack_messages(messages, 2)
    indices = pc.index_in(keys.view(np.int64), pa.array(duplicate_keys))
    return np.append(counts, 1)[indices.fill_null(-1).to_numpy()]


def extract_blobs(messages: pa.Table) -> list[bytes]:
    """Return the payloads of the blob messages in ``messages``."""
    header_size = struct.calcsize(BLOB_HEADER_FORMAT)
    return [
        blob[header_size:]
        for blob in messages["data"].to_pylist()
        if blob.startswith(ZERO_COUNT_HEADER)
    ]


def unpack_messages(
    messages: pa.Table | pa.RecordBatch, num_columns: int | None = None
) -> np.ndarray:
    """Decode the first ``num_columns`` columns of each record. Message order is not guaranteed."""
    payloads = [
        payload
        for payload in messages["data"].to_pylist()
        if not payload.startswith(ZERO_COUNT_HEADER)
    ]
    num_columns = num_columns or max((payload[4] for payload in payloads), default=1)
    counts = [struct.unpack_from("<I", payload)[0] for payload in payloads]
    columns = np.zeros((num_columns, sum(counts)), "<i8")
    byte_view = columns.view(np.uint8).reshape(num_columns, sum(counts), 8)
    decompressor = zstandard.ZstdDecompressor()
    for payload, count, offset in zip(
        payloads, counts, arrays.lengths_to_offsets(counts)
    ):
        byte_widths = payload[5 : 5 + payload[4]]
        content = decompressor.decompress(payload[5 + payload[4] :])
        planes = iter(np.frombuffer(content, np.uint8).reshape(sum(byte_widths), count))
        for column, byte_width in enumerate(byte_widths[:num_columns]):
            for byte_idx in range(byte_width):
                byte_view[column, offset : offset + count, byte_idx] = next(planes)
        np.cumsum(
            columns[0, offset : offset + count], out=columns[0, offset : offset + count]
        )
    return columns


def _pack_messages(
    routing_keys: np.ndarray, columns: list[np.ndarray | int]
) -> pa.Table:
    """Encode one message per routing key: record count, column byte widths, then byte planes.

    A plane is one byte of one column for all records. Planes are compressed as separate blocks, so
    each compresses to roughly its entropy.
    """
    order = arrays.argsort_rows(routing_keys)
    routing_keys = routing_keys[order]
    offsets = arrays.find_run_offsets(routing_keys)
    planes, byte_widths = [], []
    for column in columns:
        values = np.full(len(order), column) if np.isscalar(column) else column[order]
        values = values.astype("<u8")
        if not byte_widths:
            base_values = values[offsets[:-1]]
            values[1:] = np.diff(values)
            values[offsets[:-1]] = base_values
        byte_widths.append((int(values.max(initial=0)).bit_length() + 7) // 8)
        planes += [
            values.view(np.uint8)[byte_idx::8].copy()
            for byte_idx in range(byte_widths[-1])
        ]

    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        frame = compressor.compressobj(len(planes) * (end - start))
        parts = [struct.pack("<IB", end - start, len(byte_widths)), bytes(byte_widths)]
        for plane in planes:
            parts.append(frame.compress(plane[start:end]))
            parts.append(frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        payloads.append(b"".join([*parts, frame.flush()]))
    return pa.table(
        {"shard": routing_keys[offsets[:-1]], "data": pa.array(payloads, pa.binary())}
    )


def _relay_messages(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["data"]).to_numpy()
        for rows in arrays.batches_by_weight(sizes, RELAY_BATCH_BYTES):
            columns = unpack_messages(batch[rows])
            yield from _pack_messages(columns[-1] // span, list(columns)).to_batches()
            for blob in batch["data"][rows].to_pylist():
                if blob.startswith(ZERO_COUNT_HEADER):
                    _, destination = struct.unpack_from(BLOB_HEADER_FORMAT, blob)
                    yield pa.record_batch(
                        {"shard": [destination // span], "data": [blob]}
                    )


def _emit_key_counts(
    post: ShardExchange, bits: int, keys_of: Callable, shard: int, rows: pa.Table
) -> pa.Table:
    keys = np.sort(keys_of(rows))
    offsets = arrays.find_run_offsets(keys)
    keys = keys[offsets[:-1]]
    return post.pack(post.home(keys, bits), keys, np.diff(offsets), shard)


def _emit_duplicate_counts(post: ShardExchange, _: int, reports: pa.Table) -> pa.Table:
    keys, counts, senders = unpack_messages(reports, 3)
    first_idx, group_ids = arrays.factorize_rows(keys - keys.min())
    counts = arrays.sum_by_group(group_ids, counts, len(first_idx))[group_ids]
    return post.pack(senders[counts > 1], keys[counts > 1], counts[counts > 1])
