"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re
from datetime import date

import pytest
from feedlake.operators import broadcast
from feedlake.operators.bloom import apply_bloom_filter
from feedlake.queries import audits, dashboards, models
from feedlake.reports import topics
from feedlake.schemas import FEED_ENTRIES
from feedlake.sources.tables import read_table
from tests.samples import create_poll_df
from tests.support import physical_plan

REPORTS = [
    dashboards.headline_words,
    dashboards.negative_spikes,
    dashboards.publishing_hours,
    dashboards.tag_pairs,
    dashboards.topic_sentiment,
    audits.article_dwell,
    audits.headline_edits,
    audits.missed_runs,
    audits.source_freshness,
    audits.story_versions,
]


@pytest.fixture
def verbose(spark):
    """Return a session that prints plans without truncating scan metadata."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.mark.parametrize("query", REPORTS, ids=lambda query: query.__name__)
def test_reports_avoid_cross_joins_and_global_windows(spark, awkward_dir, query):
    plan = physical_plan(query(spark, awkward_dir))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_sentiment_distribution_uses_predicate_pushdown_and_column_pruning(
    verbose, awkward_dir
):
    plan = physical_plan(dashboards.sentiment_distribution(verbose, awkward_dir))
    assert "EqualTo(pubdate,2024-01-30)" in plan
    assert "ReadSchema: struct<pubdate:date,sentiment:string>" in plan


@pytest.mark.parametrize("query", [dashboards.top_stories, dashboards.top_authors])
def test_rankings_apply_group_limit_before_shuffle(spark, awkward_dir, query):
    plan = physical_plan(query(spark, awkward_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "query", [dashboards.publishing_hours, dashboards.headline_words]
)
def test_self_join_with_aggregate_scans_input_once(spark, awkward_dir, query):
    result_df = query(spark, awkward_dir)
    result_df.collect()
    final_plan, _, _ = physical_plan(result_df).partition("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_inference_runs_once_after_deduplication(spark, awkward_dir):
    plan = physical_plan(models.sentiment_inference(spark, awkward_dir))
    assert plan.count("ArrowEvalPython") == plan.count("Exchange") == 1
    assert (
        plan.index("ArrowEvalPython")
        < plan.index("Exchange")
        < plan.index("partial_min(")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    filtered_df = apply_bloom_filter(df, spark.range(0, 100_000, 10), ["id"], 10_000)
    assert filtered_df.filter("id % 10 = 0").count() == 10_000
    assert filtered_df.count() < 11_000


def test_tag_pairs_scans_entries_once_and_repartitions_long_tag_lists(
    spark, awkward_dir
):
    input_files = dashboards.tag_pairs(spark, awkward_dir).inputFiles()
    assert not any("feed_entries" in file for file in input_files)
    pairs_df = topics.tag_pairs(
        create_poll_df(spark, "a", "b", tags=[{"term": str(n)} for n in range(300)])
    )
    assert pairs_df.count() == 300 * 299 // 2
    assert re.search(
        r"Exchange hashpartitioning\(list_id#\d+, start#", physical_plan(pairs_df)
    )
