"""Tests that streaming output is independent of batch boundaries, restarts and redeliveries."""

import shutil
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from feedlake.operators.ranking import top_k
from feedlake.reports.dashboards import score_desc_order
from feedlake.schemas import FEED_ENTRIES, FEED_REGISTRY, FEED_RESPONSES, NEWS_DATA
from feedlake.sources.tables import read_table
from feedlake.streaming import dashboards
from feedlake.streaming.outages import FeedOutages
from feedlake.streaming.runner import Runner, read_landing
from feedlake.streaming.windows import SourceWindowCounts
from tests.samples import MORNING, create_poll_df, make_poll_rows, response
from tests.support import (
    assert_same_rows,
    collect_column,
    create_df,
    collect_rows,
    read_table_rows,
    write_rows,
)


class CrashAfterStoring(Runner):
    """Runner that forces a replay by failing between the batch write and the checkpoint commit."""

    def start(self, stream_df, process_batch, mode="append"):
        def write_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("crashed")

        return super().start(stream_df, write_and_crash, mode)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that lands rows as one file and runs a job from its checkpoint until caught up."""
    landing_dir = tmp_path / "landing"
    checkpoint_dir = str(tmp_path / "checkpoint")

    def land_and_run(start_job, schema, rows, redeliver=False):
        write_rows(
            landing_dir / f"poll-{len(list(landing_dir.glob('*')))}" / "part.parquet",
            schema,
            rows,
        )
        stream_df = read_landing(spark, str(landing_dir), schema)
        if redeliver:
            with pytest.raises(Exception, match="crashed"):
                start_job(
                    stream_df, CrashAfterStoring(checkpoint_dir)
                ).awaitTermination()
        start_job(stream_df, Runner(checkpoint_dir)).awaitTermination()

    return land_and_run


def deliver_in_three_batches(deliver, start_job, schema, rows):
    batch_size = len(rows) // 3
    deliver(start_job, schema, rows[:batch_size])
    deliver(start_job, schema, rows[batch_size : 2 * batch_size], redeliver=True)
    deliver(start_job, schema, rows[2 * batch_size :])


def test_daily_sentiment_matches_batch_aggregation(
    spark, tmp_path, awkward_dir, deliver
):
    table = dashboards.daily_sentiment_table(spark, str(tmp_path / "table"))

    def start_job(news_df, runner):
        return dashboards.stream_daily_sentiment(news_df, table, runner)

    deliver_in_three_batches(
        deliver, start_job, NEWS_DATA, read_table_rows(awkward_dir, "news_data")
    )

    grouped_news = read_table(spark, awkward_dir, "news_data").groupBy(
        "pubdate", "sentiment"
    )
    expected_df = grouped_news.agg(
        F.count("*").alias("cnt"), F.avg("score").alias("mean_score")
    )
    assert_same_rows(table.read(), expected_df)


def test_top_stories_match_batch_ranking(spark, tmp_path, awkward_dir, deliver):
    table = dashboards.daily_top_stories_table(spark, str(tmp_path / "table"))

    def start_job(news_df, runner):
        return dashboards.stream_top_stories(news_df, table, runner, k=5)

    deliver_in_three_batches(
        deliver, start_job, NEWS_DATA, read_table_rows(awkward_dir, "news_data")
    )

    non_neutral_df = read_table(spark, awkward_dir, "news_data").filter(
        "pubdate IS NOT NULL AND sentiment IN ('positive', 'negative')"
    )
    sort_order = score_desc_order("unique_id", "source", "title", "link")
    assert_same_rows(
        table.read(), top_k(non_neutral_df, ["pubdate", "sentiment"], sort_order, 5)
    )


def test_sliding_windows_deduplicate_rows_and_include_late_data(
    spark, tmp_path, awkward_dir, deliver
):
    window_counts = SourceWindowCounts(spark, str(tmp_path / "table"))
    rng = Random(4)
    rows = read_table_rows(awkward_dir, "feed_entries")
    rows.sort(key=lambda row: row["fetched_at"] + timedelta(days=3 * rng.random()))
    lateness_cutoff = max(row["fetched_at"] for row in rows) - timedelta(days=3)
    late_rows = make_poll_rows(
        "Three days late", poll_id=-1, fetched_at=lateness_cutoff
    )

    deliver_in_three_batches(deliver, window_counts.start, FEED_ENTRIES, rows)
    deliver(window_counts.start, FEED_ENTRIES, late_rows)

    expected_df = (
        create_df(spark, FEED_ENTRIES, rows + late_rows)
        .groupBy(F.window("fetched_at", "2 hours", "30 minutes"), "source")
        .agg(
            F.count_distinct("poll_id", "feed_pos").alias("entries"),
            F.count_distinct(F.nvl("title", F.lit("nan"))).alias("headlines"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    assert_same_rows(window_counts.read(), expected_df)


def test_outage_opens_on_third_consecutive_failure_and_closes_on_success(
    spark, tmp_path, deliver
):
    outages = FeedOutages(spark, str(tmp_path / "table"))

    def deliver_and_read_outages(**statuses):
        attempts = [
            response(
                int(name[1:]),
                status=status,
                fetched_at=MORNING + timedelta(int(name[1:])),
            )
            for name, status in statuses.items()
        ]
        deliver(outages.start, FEED_RESPONSES, attempts)
        return [
            (row["failures"], row["recovered_at"])
            for row in collect_rows(outages.read())
        ]

    assert deliver_and_read_outages(r1=503, r2=None) == []
    assert deliver_and_read_outages(r3=400) == [(3, None)]
    assert deliver_and_read_outages(r4=500, r5=399, r6=500) == [
        (4, MORNING + timedelta(5))
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_outages_match_sequential_reference_implementation(
    spark, tmp_path, awkward_dir, deliver
):
    attempts = read_table_rows(awkward_dir, "feed_responses")
    attempts.sort(key=lambda row: (row["fetched_at"], row["response_id"]))
    failure_streaks, open_streaks = [], {}
    for row in attempts:
        source = row["source"]
        fetched_at = row["fetched_at"]
        if (row["status"] or 400) < 400:
            open_streaks.pop(source, {})["recovered_at"] = fetched_at
            continue
        if source not in open_streaks:
            start_fields = {
                "first_response_id": row["response_id"],
                "source": source,
                "started_at": fetched_at,
            }
            failure_streaks.append(
                open_streaks.setdefault(
                    source, start_fields | {"failures": 0, "recovered_at": None}
                )
            )
        open_streaks[source].update(
            last_failure_at=fetched_at, failures=open_streaks[source]["failures"] + 1
        )
    expected = [streak for streak in failure_streaks if streak["failures"] >= 3]
    outages = FeedOutages(spark, str(tmp_path / "table"))

    deliver_in_three_batches(deliver, outages.start, FEED_RESPONSES, attempts)

    assert len(expected) > 5
    assert_same_rows(outages.read(), expected)


def test_processing_time_job_keeps_running_and_skips_uncommitted_files(spark, tmp_path):
    table = dashboards.daily_sentiment_table(spark, str(tmp_path / "table"))
    landing_dir = tmp_path / "landing"
    article = {"pubdate": date(2024, 1, 1), "sentiment": "neutral"}
    write_rows(landing_dir / "first" / "part.parquet", NEWS_DATA, [article])
    shutil.copytree(landing_dir / "first", landing_dir / "second" / "_temporary")
    runner = Runner(
        str(tmp_path / "checkpoint"), every="200 milliseconds", partitions=3
    )
    news_df = read_landing(spark, str(landing_dir), NEWS_DATA, max_batch_bytes=2**20)
    query = dashboards.stream_daily_sentiment(news_df, table, runner)
    try:
        query.processAllAvailable()
        assert collect_column(table.read(), "cnt") == [1]
        (landing_dir / "second/_temporary/part.parquet").rename(
            landing_dir / "second/part.parquet"
        )
        query.processAllAvailable()
        assert collect_column(table.read(), "cnt") == [2]
    finally:
        query.stop()
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") != "3"


def test_table_rejects_stream_with_different_checkpoint(spark, tmp_path, deliver):
    outages = FeedOutages(spark, str(tmp_path / "table"))
    deliver(outages.start, FEED_RESPONSES, [response(1, status=503)])
    responses_df = read_landing(spark, str(tmp_path / "landing"), FEED_RESPONSES)
    with pytest.raises(Exception, match="another checkpoint"):
        outages.start(
            responses_df, Runner(str(tmp_path / "another"))
        ).awaitTermination()
