"""Connected components of a graph whose nodes are strings or integers.

Each task first computes the components within its own partition. Those that span partitions are
merged by alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The number of iterations is logarithmic in the path length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.totals import with_group_aggregates
from feedlake.session import cut_lineage

# Edges are processed in chunks to bound task memory regardless of partition size.
EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame, locality: Sequence[str] = ()) -> DataFrame:
    """Map every node of ``edges(a, b)`` to its component's smallest node: ``(node, component)``.

    ``locality`` lists columns whose values connected edges tend to share. It is only a
    partitioning hint for performance and does not affect the result.
    """
    if locality:
        edges = edges.hint("rebalance", *locality)
    edges = edges.select("a", "b")
    local_labels = cut_lineage(
        edges.mapInArrow(_label_chunks, edges.schema.toNullable())
    )
    roots = local_labels.groupBy("a").agg(F.min("b").alias("root"))
    merged_roots = _contract_edges(_link_to_min_neighbour(local_labels)).toDF(
        "root", "component"
    )
    return roots.join(merged_roots, "root", "left").select(
        F.col("a").alias("node"), F.coalesce("component", "root").alias("component")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges until each ``a`` points to its component's minimum. Requires ``a > b``."""
    edges = cut_lineage(edges)
    while not _is_star_forest(edges):
        edges = cut_lineage(_small_star(_large_star(edges)))
    return edges


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["a"], spread_by="b", lowest=F.min("b"))


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Return edges linking each node's other neighbours to its minimum neighbour."""
    non_min_edges = _with_min_neighbour(edges).filter(F.col("b") != F.col("lowest"))
    return non_min_edges.select("b", "lowest").toDF("a", "b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of its neighbourhood."""
    symmetric_edges = edges.union(edges.select("b", "a"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(
        F.col("b") > F.col("a")
    )
    return (
        larger_neighbours.select("b", F.least("a", "lowest")).toDF("a", "b").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node, "lowest")
        .toDF("a", "b")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select("a", F.lit(True)).union(edges.select("b", F.lit(False)))
    by_node = endpoints.toDF("node", "is_child").groupBy("node")
    node_status = by_node.agg(
        (F.bool_or("is_child") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= EDGES_PER_CHUNK:
            yield local_components(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield local_components(pa.Table.from_batches(chunk))


def local_components(edges: pa.Table) -> pa.RecordBatch:
    """Return one edge from each node to its component's smallest node, using union-find."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks, edges["a"].type)
    nodes = pc.unique(endpoints).sort()
    a, b = (pc.index_in(edges[name], nodes).to_numpy() for name in ("a", "b"))
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"a": nodes, "b": nodes.take(root)})
