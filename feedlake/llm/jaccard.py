"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

1. Count shingles across the corpus. The counts estimate probe costs in :mod:`segments` and prune
   documents with too many unique shingles. Identical sets are deduplicated.
2. Group the remaining sets into posting lists by segment signature. Each list selects one probing
   set as its *pivot*, and every member is verified against that pivot, so a list of ``n``
   near-duplicates costs ``n`` comparisons.
3. Any remaining edge joins two members of one list, and matters only if step 2 left them in
   different components. Such lists form clusters, whose components are compared pairwise in blocks
   of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import arrays
from feedlake.llm.exchange import (
    SHARD_BYTES,
    ShardExchange,
    ShardedDataFrame,
    get_global_key_counts,
    cogroup_shards,
    unpack_messages,
)
from feedlake.llm.segments import MAX_FREQUENCY, ShingleSets, Signatures, is_similar
from feedlake.operators.broadcast import broadcast_if_small
from feedlake.operators.components import (
    EDGES_PER_CHUNK,
    connected_components,
    local_components,
)
from feedlake.operators.totals import with_group_aggregates
from feedlake.session import cut_lineage

SHINGLE_SET_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, text string, frequency binary"
)
CANDIDATE_SCHEMA = "shard long, pivot long, members array<long>"
COMPARISON_SCHEMA = "a long, b long, linked boolean"

# Target shingles per block. A fixed overhead per set also bounds the number of sets in a block.
BLOCK_SHINGLES, SET_OVERHEAD = 500_000, 500
SHINGLES_PER_PRODUCT = 2048


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Cluster ``documents(doc_id, text)``, returning ``(doc_id, n_shingles, component_id)`` per row.

    Two documents are linked if the Jaccard similarity of their ``shingle_size``-word shingles is at
    least ``threshold_pct`` percent. ``component_id`` is the smallest id in the connected component.
    Words are split on ASCII whitespace, with A-Z case-folded. A text with fewer than
    ``shingle_size`` words is a single shingle.

    A null or wordless text has no shingles and is never linked. Rows with a null id are never
    linked either. Duplicate rows each produce an output row. Other columns are ignored.
    """
    join = _JaccardJoin(shingle_size, threshold_pct)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shards = ShardedDataFrame.deal(rows, "text", shard_bytes)
    frequencies = shards.repeated_keys(partial(join.shingle_keys, shards.key_bits))
    sets = cut_lineage(
        shards.each_with(
            frequencies, partial(join.sets, shards.key_bits), SHINGLE_SET_SCHEMA
        )
    )

    eligible = sets.filter(F.col("digest").isNotNull())
    representative = F.min(F.struct("doc_id", "n_shingles", "text", "frequency")).alias(
        "first"
    )
    distinct_sets = cut_lineage(
        eligible.groupBy("digest").agg(representative).select("digest", "first.*")
    )
    components = _find_similarity_components(distinct_sets, join, shard_bytes // 2)
    component_id = F.coalesce("component", "doc_id").alias("component_id")
    component_by_digest = distinct_sets.join(components, "doc_id", "left").select(
        "digest", component_id
    )
    clustered = eligible.join(component_by_digest, "digest").select(
        "doc_id", "n_shingles", "component_id"
    )
    singletons = sets.filter(F.col("digest").isNull()).select(
        "doc_id", "n_shingles", "doc_id"
    )
    return clustered.union(singletons)


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the row of ``documents`` with the smallest id in each cluster, unchanged.

    If several rows share that id, keep the one whose text sorts first. All rows with a null id are
    kept.
    """
    duplicate_ids = cut_lineage(
        clusters.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = component_id) AS stays"),
            F.count("*").alias("copies"),
        )
        .filter("NOT stays OR copies > 1")
    )
    num_ids, num_tied_ids = duplicate_ids.agg(F.count("*"), F.count_if("stays")).first()
    join_condition = documents["doc_id"] == duplicate_ids["doc_id"]
    unique_rows = documents.join(
        broadcast_if_small(duplicate_ids, num_ids), join_condition, "left_anti"
    )
    if not num_tied_ids:
        return unique_rows
    tied_rows = documents.join(
        broadcast_if_small(duplicate_ids.filter("stays"), num_tied_ids),
        join_condition,
        "semi",
    )
    first_by_text = F.min_by(F.struct("*"), F.coalesce("text", F.lit("")))
    return unique_rows.union(
        tied_rows.groupBy("doc_id").agg(first_by_text.alias("row")).select("row.*")
    )


def _find_similarity_components(
    sets: DataFrame, join: _JaccardJoin, shard_bytes: int
) -> DataFrame:
    """Return ``(doc_id, component)`` for each of the distinct ``sets`` that is linked to another."""
    shards = ShardedDataFrame.deal(
        sets.select("doc_id", "text", "frequency"), "text", shard_bytes
    )
    entries = shards.each(partial(join.list_entries, shards.post))
    pivots = shards.post.gather(entries, partial(_choose_pivots, shards.post))
    candidates = shards.each_with(pivots, join.candidates, CANDIDATE_SCHEMA)
    candidates = candidates.join(
        sets.select(F.col("doc_id").alias("pivot"), "text"), "pivot"
    )
    comparisons = cut_lineage(
        cogroup_shards(shards.rows, candidates, join.verify, COMPARISON_SCHEMA)
    )

    components = cut_lineage(
        _compute_components(comparisons.filter("linked")).toDF("doc_id", "component")
    )
    members = comparisons.select("a", "b").join(
        components.toDF("a", "component"), "a", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "a"))
    spans_components = F.min("component") != F.max("component")
    unresolved = cut_lineage(
        with_group_aggregates(members, ["b"], "a", mixed=spans_components).filter(
            "mixed"
        )
    )
    if unresolved.isEmpty():
        return components

    nodes = unresolved.select(F.col("a").alias("doc_id"), "component").distinct()
    nodes = nodes.join(
        _compute_components(unresolved).toDF("doc_id", "cluster"), "doc_id"
    )
    merged = _compute_components(
        cut_lineage(_find_cross_component_edges(sets, nodes, join))
    )
    relabelled = components.join(merged.toDF("component", "merged"), "component").drop(
        "component"
    )
    labels = components.union(relabelled).union(merged)
    return labels.groupBy("doc_id").agg(F.min("component").alias("component"))


def _compute_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, coalescing first to reduce merging across partitions."""
    num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_CHUNK))
    return connected_components(edges.coalesce(num_partitions))


def _find_cross_component_edges(
    sets: DataFrame, nodes: DataFrame, join: _JaccardJoin
) -> DataFrame:
    """Return edges ``(a, b)`` between the components within each cluster of ``nodes``.

    A large component gets dedicated blocks, which are never compared with each other. The small
    components of a cluster are pooled into shared blocks.
    """
    weight = F.sum(F.col("n_shingles") + SET_OVERHEAD)
    nodes = cut_lineage(nodes.join(sets.select("doc_id", "n_shingles"), "doc_id"))
    is_small = weight <= BLOCK_SHINGLES
    nodes = with_group_aggregates(
        nodes, ["cluster", "component"], "doc_id", pooled=is_small
    )
    group_id = F.xxhash64("cluster", F.when(~F.col("pooled"), F.col("component")))
    nodes = nodes.withColumn("group", group_id)
    num_blocks = F.ceil(weight / BLOCK_SHINGLES)
    nodes = cut_lineage(
        with_group_aggregates(nodes, ["group"], "doc_id", blocks=num_blocks)
    )
    groups = nodes.select("cluster", "group", "pooled", "blocks").distinct()
    block_pairs = (
        groups.alias("x")
        .join(groups.alias("y"), "cluster")
        .filter("x.group < y.group OR x.pooled AND y.pooled")
        .withColumn("i", F.expr("explode(sequence(0L, x.blocks - 1))"))
        .withColumn(
            "j", F.expr("explode(sequence(if(x.group = y.group, i, 0L), y.blocks - 1))")
        )
        .select(
            F.xxhash64("x.group", "i").alias("left"),
            F.xxhash64("y.group", "j").alias("right"),
        )
        .withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))
    )
    block_id = F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), "blocks")).alias(
        "block"
    )
    members = nodes.join(sets, "doc_id").select(block_id, "component", "text")
    by_block_pair = members.join(block_pairs, "block").groupBy("left", "right")
    return by_block_pair.applyInArrow(
        lambda block_pair: join.link_blocks(block_pair), "a long, b long"
    )


def _choose_pivots(post: ShardExchange, _: int, entries: pa.Table) -> pa.Table:
    """Select the smallest probe id in each posting list where a probe matches another indexed set."""
    keys, set_counts, indexed, probed, probe_ids, senders = unpack_messages(entries, 6)
    first_idx, group_ids = arrays.factorize_rows(keys.view(np.uint64))
    set_counts, indexed, probe_counts = (
        arrays.sum_by_group(group_ids, column, len(first_idx))
        for column in (set_counts, indexed, probed)
    )
    pivots = np.full(len(first_idx), np.iinfo(np.int64).max)
    np.minimum.at(pivots, group_ids[probed > 0], probe_ids[probed > 0])
    has_candidates = ((set_counts > 1) & (indexed > 0) & (probe_counts > 0))[group_ids]
    return post.pack(
        senders[has_candidates], keys[has_candidates], pivots[group_ids[has_candidates]]
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """Executor-side steps of the Jaccard join, each run on a shard or a pair of blocks."""

    width: int
    percent: int

    def shingle_keys(self, bits: int, rows: pa.Table) -> np.ndarray:
        """Return truncated hashes for counting shingles. Collisions can only inflate a count."""
        return ShingleSets.of(rows["text"], self.width).hashes >> (64 - bits)

    def sets(
        self, bits: int, _: int, rows: pa.Table, frequencies: pa.Table
    ) -> pa.Table:
        """Return each document's set size, plus its set if it shares enough shingles to match."""
        sets = ShingleSets.of(rows["text"], self.width)
        frequency = get_global_key_counts(frequencies, sets.hashes >> (64 - bits))
        num_shared = arrays.row_sums(frequency > 1, sets.offsets)
        is_eligible = (num_shared > 0) & (100 * num_shared >= self.percent * sets.sizes)
        is_eligible = pc.and_(is_eligible, rows["doc_id"].is_valid())
        frequency = np.minimum(frequency, MAX_FREQUENCY).astype(np.uint16)
        set_columns = {
            "digest": sets.digests(),
            "text": rows["text"],
            "frequency": arrays.to_binary(frequency, sets.offsets),
        }
        set_columns = {
            name: pc.if_else(is_eligible, column, None)
            for name, column in set_columns.items()
        }
        return pa.table(
            {"doc_id": rows["doc_id"], "n_shingles": sets.sizes} | set_columns
        )

    def list_entries(self, post: ShardExchange, shard: int, rows: pa.Table) -> pa.Table:
        """Emit one record per posting list in the shard, with the smallest id of its probing sets."""
        doc_ids, entries = self._signatures(rows)
        first_idx, group_ids = arrays.factorize_rows(entries.key)
        probe_ids = np.full(len(first_idx), np.iinfo(np.int64).max)
        np.minimum.at(
            probe_ids, group_ids[entries.probes], doc_ids[entries.owner[entries.probes]]
        )
        is_other_set = entries.owner != entries.owner[first_idx][group_ids]
        has_multiple_sets, indexed, probed = (
            arrays.sum_by_group(group_ids, flag, len(first_idx)) > 0
            for flag in (is_other_set, ~entries.probes, entries.probes)
        )
        keys = entries.key[first_idx]
        probe_ids = probe_ids * probed
        return post.pack(
            post.home(keys),
            keys,
            1 + has_multiple_sets,
            indexed,
            probed,
            probe_ids,
            shard,
        )

    def candidates(self, shard: int, rows: pa.Table, pivots: pa.Table) -> pa.Table:
        """Return the sets that share a posting list with each pivot, as sorted-shard row indices."""
        doc_ids, entries = self._signatures(rows)
        keys, pivot_ids = unpack_messages(pivots, 2)
        key_idx = (
            pc.index_in(entries.key.view(np.int64), pa.array(keys))
            .fill_null(-1)
            .to_numpy()
        )
        member_idx = entries.owner[key_idx >= 0]
        pair_pivot_ids = pivot_ids[key_idx[key_idx >= 0]]
        unique_idx, _ = arrays.factorize_rows(
            pair_pivot_ids.view(np.uint64), member_idx
        )
        unique_idx = unique_idx[
            doc_ids[member_idx[unique_idx]] != pair_pivot_ids[unique_idx]
        ]
        offsets = arrays.find_run_offsets(pair_pivot_ids[unique_idx])
        return pa.table(
            {
                "shard": np.full(len(offsets) - 1, shard),
                "pivot": pair_pivot_ids[unique_idx[offsets[:-1]]],
                "members": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), member_idx[unique_idx]
                ),
            }
        )

    def verify(self, _: int, rows: pa.Table, candidates: pa.Table) -> pa.Table:
        """Verify each candidate against its pivot using the exact intersection size."""
        rows = _sort_documents(rows)
        sets, pivots = (
            ShingleSets.of(side["text"], self.width) for side in (rows, candidates)
        )
        members = candidates["members"].combine_chunks()
        member_idx = members.flatten().to_numpy()
        pivot_idx = pc.list_parent_indices(members).to_numpy()
        overlaps = [
            len(np.intersect1d(sets[m], pivots[p], True))
            for m, p in zip(member_idx, pivot_idx)
        ]
        is_match = is_similar(
            np.array(overlaps),
            sets.sizes[member_idx],
            pivots.sizes[pivot_idx],
            self.percent,
        )
        pairs = {
            "a": rows["doc_id"].take(member_idx),
            "b": candidates["pivot"].take(pivot_idx),
        }
        return pa.table(pairs | {"linked": is_match})

    def link_blocks(self, block_pair: pa.Table) -> pa.Table:
        """Compute two blocks' pairwise overlaps as a matrix product and return a spanning forest."""
        sides = [
            block_pair.filter(pc.equal(block_pair["block"], block_pair[side]))
            for side in ("left", "right")
        ]
        left, right = (ShingleSets.of(side["text"], self.width) for side in sides)
        common_shingles = np.intersect1d(left.hashes, right.hashes)
        overlaps = np.zeros((len(sides[0]), len(sides[1])), np.int64)
        for start in range(0, len(common_shingles), SHINGLES_PER_PRODUCT):
            chunk = common_shingles[start : start + SHINGLES_PER_PRODUCT]
            overlaps += (
                _build_incidence_matrix(left, chunk)
                @ _build_incidence_matrix(right, chunk).T
            ).astype(np.int64)
        a, b = np.nonzero(
            is_similar(overlaps, left.sizes[:, None], right.sizes, self.percent)
        )
        edges = pa.table(
            {"a": sides[0]["component"].take(a), "b": sides[1]["component"].take(b)}
        )
        forest = pa.table(local_components(edges))
        return forest.filter(pc.not_equal(forest["a"], forest["b"]))

    def _signatures(self, rows: pa.Table) -> tuple[np.ndarray, Signatures]:
        rows = _sort_documents(rows)
        frequency, _ = arrays.from_binary(rows["frequency"], np.uint16)
        sets = ShingleSets.of(rows["text"], self.width)
        return rows["doc_id"].to_numpy(), Signatures.of(sets, frequency, self.percent)


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _build_incidence_matrix(sets: ShingleSets, shingles: np.ndarray) -> np.ndarray:
    """Build a 0/1 set-by-shingle membership matrix. ``shingles`` must be sorted ascending."""
    in_range_idx = np.flatnonzero(
        (sets.hashes >= shingles[0]) & (sets.hashes <= shingles[-1])
    )
    column_idx = np.searchsorted(shingles, sets.hashes[in_range_idx])
    is_match = shingles[column_idx] == sets.hashes[in_range_idx]
    matrix = np.zeros((len(sets.sizes), len(shingles)), np.float32)
    matrix[
        np.searchsorted(sets.offsets, in_range_idx[is_match], "right") - 1,
        column_idx[is_match],
    ] = 1
    return matrix
