"""Approximate nearest neighbour search by inner product, over learned partitions.

Every vector is stored in the partition that the :class:`Router` ranks highest. A query probes its
top few partitions, where candidates are ranked by their exact inner product. The number of probes
is calibrated against brute-force search, since it depends on how clustered the data is.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm import arrays
from feedlake.llm.routing import Router
from feedlake.operators.ranking import top_k
from feedlake.session import cut_lineage

log = logging.getLogger(__name__)

MATCH_SCHEMA = "query_id long, vec_id long, score double, part int"

# Per-task memory budgets: vector components on each side of a search, and entries per score matrix.
CELL_COMPONENTS = 2_000_000
MATRIX_SIZE = 1_000_000
MIN_ROWS_PER_PARTITION = 32


@dataclass(frozen=True)
class ProbeCalibration:
    """The number of partitions to probe per query, and the recall measured against brute force."""

    probes: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors as ``rows(vec_id, embedding, part)``, with the size of each partition."""

    rows: DataFrame
    router: Router
    part_sizes: list[int]

    @classmethod
    def build(
        cls, vectors: DataFrame, num_partitions: int = 64, sample_rows: int = 8192
    ) -> VectorIndex:
        """Index ``vectors(vec_id, embedding)``, learning partitions from ``sample_rows`` of them.

        More partitions make searches cheaper; sample at least 100 rows per partition. See
        :func:`clean_vectors` for which rows are dropped. Empty input produces an empty index.
        """
        vectors = cut_lineage(clean_vectors(vectors))
        dimensions = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
        sample = _embeddings_to_matrix(
            _sample_vectors(vectors, sample_rows)["embedding"], dimensions
        )
        num_partitions = max(
            1, min(num_partitions, len(sample) // MIN_ROWS_PER_PARTITION)
        )
        router = Router.learn(sample, num_partitions)
        rows = cut_lineage(
            vectors.withColumn("part", _route_to_partitions(router, 1)[0])
        )
        partition_sizes = dict(rows.groupBy("part").count().collect())
        return cls(
            rows,
            router,
            [partition_sizes.get(partition, 0) for partition in range(num_partitions)],
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int = 20,
        target_recall: float = 0.95,
        sample_rows: int = 256,
    ) -> ProbeCalibration:
        """Find the fewest probes that reach ``target_recall`` for sampled queries over all rows."""
        sample = _sample_vectors(clean_vectors(queries), sample_rows)
        dimensions = self.router.dimensions

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_neighbours(
                    sample, pa.table(batch), k, dimensions
                ).to_batches()

        ground_truth = _top_k_matches(
            self.rows.mapInArrow(search_brute_force, MATCH_SCHEMA), k
        ).toArrow()
        if len(ground_truth) == 0:
            return ProbeCalibration(1, 1.0)
        probe_ranks = np.argsort(
            self.router.ranked_parts(
                _embeddings_to_matrix(sample["embedding"], dimensions)
            )
        )
        query_idx = pc.index_in(
            ground_truth["query_id"], sample["vec_id"].combine_chunks()
        ).to_numpy()
        recalls = np.cumsum(
            np.bincount(probe_ranks[query_idx, ground_truth["part"].to_numpy()])
        ) / len(ground_truth)
        cutoff_idx = int(np.argmax(recalls >= target_recall))
        calibration = ProbeCalibration(cutoff_idx + 1, float(recalls[cutoff_idx]))
        log.info(
            "%s of %d parts, on %d queries",
            calibration,
            len(self.part_sizes),
            len(sample),
        )
        return calibration

    def search(self, queries: DataFrame, num_probes: int, k: int = 20) -> DataFrame:
        """Return the top ``k`` matches found for each query as ``(query_id, rank, vec_id, score)``.

        ``score`` is the inner product in double precision, and ties go to the smaller ``vec_id``.
        A query never matches its own id. It probes more than ``num_probes`` partitions if needed to
        reach ``k`` other rows. Large partitions and query sets are both split into blocks by id.
        """
        dimensions = self.router.dimensions
        queries = cut_lineage(clean_vectors(queries))
        rows_per_block = max(1, CELL_COMPONENTS // dimensions)
        num_query_blocks = max(1, math.ceil(queries.count() / rows_per_block))
        num_row_blocks = F.lit(
            [max(1, math.ceil(size / rows_per_block)) for size in self.part_sizes]
        )
        num_row_blocks = num_row_blocks[F.col("part")]

        def hash_to_block(num_blocks: Column) -> Column:
            return F.pmod(F.xxhash64("vec_id"), num_blocks).cast("int")

        def explode_blocks(num_blocks: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), num_blocks - 1))

        routed_queries = (
            queries.withColumn(
                "parts",
                _route_to_partitions(self.router, num_probes, self.part_sizes, k + 1),
            )
            .select("vec_id", "embedding", F.explode_outer("parts").alias("part"))
            .withColumn("row_block", explode_blocks(num_row_blocks))
            .withColumn("query_block", hash_to_block(F.lit(num_query_blocks)))
        )
        candidates = self.rows.withColumn("row_block", hash_to_block(num_row_blocks))
        candidates = candidates.withColumn(
            "query_block", explode_blocks(F.lit(num_query_blocks))
        )
        group_keys = ["part", "row_block", "query_block"]
        cogrouped = routed_queries.groupBy(group_keys).cogroup(
            candidates.groupBy(group_keys)
        )
        matches = cogrouped.applyInArrow(
            lambda q, rows: _find_nearest_neighbours(q, rows, k, dimensions),
            MATCH_SCHEMA,
        )
        return _top_k_matches(matches, k).select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Return valid ``(vec_id, embedding)`` rows, deduplicated to the smallest embedding per id.

    Rows with a null id are dropped, as are vectors that are null, empty or all zeros, or have a null
    or non-finite component. Vectors of different lengths are compared as if zero-padded. Other
    columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    valid_rows = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        is_valid
    )
    return valid_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample_vectors(vectors: DataFrame, num_rows: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id")).limit(num_rows).toArrow()


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k(matches, ["query_id"], [F.desc("score"), F.col("vec_id")], k)


def _route_to_partitions(
    router: Router,
    num_probes: int,
    partition_sizes: list[int] | None = None,
    min_rows: int = 0,
) -> Column:
    """Return each embedding's top ``num_probes`` partitions, or more to cover ``min_rows`` rows."""

    @F.arrow_udf("array<int>")
    def route(embeddings: pa.Array) -> pa.Array:
        ranked_partitions = router.ranked_parts(
            _embeddings_to_matrix(embeddings, router.dimensions)
        )
        sizes = (
            np.array(partition_sizes)[ranked_partitions]
            if partition_sizes
            else np.zeros_like(ranked_partitions)
        )
        is_probed = (np.arange(ranked_partitions.shape[1]) < num_probes) | (
            sizes.cumsum(axis=1) - sizes < min_rows
        )
        offsets = arrays.lengths_to_offsets(is_probed.sum(axis=1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ranked_partitions[is_probed].astype(np.int32)
        )

    return route("embedding")


def _embeddings_to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to ``dimensions`` columns.

    Truncation is safe because components beyond the index dimensions contribute nothing to a score.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dimensions]


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return the top ``k`` candidates for each query.

    A matrix product selects a shortlist. Its rounding error depends on row position, so the final
    scores are recomputed in a fixed summation order to make identical vectors tie exactly.
    """
    query_matrix, candidate_matrix = (
        _embeddings_to_matrix(side["embedding"], dimensions)
        for side in (queries, candidates)
    )
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_matrix, source_idx = _limit_duplicate_vectors(
        candidate_matrix, candidate_ids, k + 1
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    batch_size = max(1, MATRIX_SIZE // max(len(source_idx), k * dimensions))
    for start in range(0, len(query_matrix) if len(source_idx) else 0, batch_size):
        query_batch = query_matrix[start : start + batch_size]
        approx_scores = query_batch @ candidate_matrix.T
        threshold = np.partition(approx_scores, -min(k + 1, len(source_idx)), axis=1)[
            :, -min(k + 1, len(source_idx))
        ]
        tolerance = (
            1e-12 * np.abs(query_batch).sum(axis=1) * np.abs(candidate_matrix).max()
        )
        query_idx, row_idx = np.nonzero(
            approx_scores >= (threshold - tolerance)[:, None]
        )
        is_not_self = query_ids[start + query_idx] != candidate_ids[source_idx[row_idx]]
        query_idx = query_idx[is_not_self]
        row_idx = row_idx[is_not_self]
        scores = np.zeros(len(query_idx))
        for dim in range(dimensions):
            scores += query_batch[query_idx, dim] * candidate_matrix[row_idx, dim]
        order = np.lexsort([candidate_ids[source_idx[row_idx]], -scores, query_idx])
        top_idx = order[arrays.concat_ranges(0, np.bincount(query_idx)) < k]
        results.append(
            (start + query_idx[top_idx], source_idx[row_idx[top_idx]], scores[top_idx])
        )
    query_idx, row_idx, scores = map(np.concatenate, zip(*results))
    matches = {
        "query_id": query_ids[query_idx],
        "vec_id": candidate_ids[row_idx],
        "score": scores,
    }
    return pa.table(matches | {"part": candidates["part"].take(row_idx)})


def _limit_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, max_copies: int
) -> tuple:
    """Return at most ``max_copies`` of each distinct vector, along with their row indices.

    Ties are broken by id, so only the copies with the smallest ids can appear in the results.
    """
    serialized = arrays.to_binary(
        vectors.ravel(), vectors.shape[1] * np.arange(len(vectors) + 1)
    )
    group_ids = serialized.dictionary_encode().indices.to_numpy()
    row_idx = np.lexsort([ids, group_ids])[
        arrays.concat_ranges(0, np.bincount(group_ids)) < max_copies
    ]
    return vectors[row_idx], row_idx
