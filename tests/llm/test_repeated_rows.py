"""Data skew tests: copies of one row, including its ID, make up a third of a synthetic corpus."""

from random import Random

import pytest
from pyspark.sql import functions as F

from feedlake.llm.exchange import ShardedDataFrame
from feedlake.llm.jaccard import cluster_near_duplicates
from feedlake.llm.pitman_yor import score_documents
from feedlake.llm.substrings import find_duplicate_substrings
from tests.llm.corpus import documents, random_text
from tests.support import collect_column, physical_plan

WORDS = 30
OTHERS = 600
REPEATS = 300
SHARD_BYTES = 20_000


def documents_with_duplicates(spark, doc_id):
    rng = Random(5)
    rows = [(i, random_text(rng, WORDS)) for i in range(OTHERS)]
    return documents(spark, rows + [(doc_id, random_text(rng, WORDS))] * REPEATS)


@pytest.mark.parametrize("doc_id", [-1, None])
def test_duplicates_are_balanced_across_shards_in_one_shuffle(spark, doc_id):
    sharded = ShardedDataFrame.deal(
        documents_with_duplicates(spark, doc_id)["doc_id", "text"], "text", SHARD_BYTES
    )
    shard_sizes = collect_column(sharded.rows.groupBy("shard").count(), "count")
    assert sum(shard_sizes) == OTHERS + REPEATS
    assert max(shard_sizes) < 1.5 * sum(shard_sizes) / sharded.post.shards
    first_df, second_df = (
        sharded.each(lambda _, rows: rows, sharded.rows.schema) for _ in range(2)
    )
    union_df = first_df.union(second_df)
    assert len(union_df.collect()) == 2 * sum(shard_sizes)
    assert "ReusedExchange" in physical_plan(union_df)


def test_substring_deduplication_keeps_exactly_one_copy(spark):
    result_df = find_duplicate_substrings(
        documents_with_duplicates(spark, None), shard_bytes=SHARD_BYTES
    )
    assert dict(result_df.groupBy("n_removed").count().collect()) == {
        0: OTHERS + 1,
        WORDS: REPEATS - 1,
    }


def test_all_duplicates_are_assigned_to_same_cluster(spark):
    clusters_df = cluster_near_duplicates(
        documents_with_duplicates(spark, -1), shard_bytes=SHARD_BYTES
    )
    assert sorted(collect_column(clusters_df, "component_id")) == [-1] * REPEATS + list(
        range(OTHERS)
    )


def test_language_model_trains_on_all_duplicates_and_scores_them_equally(spark):
    docs_df = documents_with_duplicates(spark, -1).withColumn("held_out", F.lit(False))
    scored = score_documents(docs_df, epochs=1, shard_bytes=SHARD_BYTES).collect()
    assert [row.train_tokens for row in scored] == [900 * (WORDS + 1)] * (
        OTHERS + REPEATS
    )
    assert len({row.score for row in scored if row.doc_id == -1}) == 1
