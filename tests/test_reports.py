"""Example-based tests for report edge cases and boundary conditions."""

from datetime import date, timedelta

import pytest

from feedlake.functions.dates import ALL_DATES, DateRange, date_in_zone
from feedlake.reports import dashboards, monitoring, stories, tone, topics
from feedlake.schemas import FEED_ENTRIES, FEED_REGISTRY, FEED_RESPONSES, NEWS_DATA
from tests.brute_force import article_key
from tests.samples import MORNING, make_poll_rows, response
from tests.support import collect_column, create_df, collect_rows, utc

DAY = date(2024, 1, 30)
MICROSECOND = timedelta(microseconds=1)


def collect_sorted_tuples(df, *columns):
    return sorted(
        (tuple(row[column] for column in columns) for row in collect_rows(df)), key=repr
    )


def polls(spark, *poll_specs):
    """Create a DataFrame with one single-entry poll per (offset from MORNING, title, fields) tuple."""
    rows = [
        row
        for poll_id, (offset, title, fields) in enumerate(poll_specs)
        for row in make_poll_rows(
            title, poll_id=poll_id, fetched_at=MORNING + offset, **fields
        )
    ]
    return create_df(spark, FEED_ENTRIES, rows)


def test_dashboard_panels_default_to_today_and_are_sorted(spark):
    today = date_in_zone()
    labels = {"a": "positive", "b": "neutral", "c": "neutral"}
    rows = [
        {
            "unique_id": key,
            "source": label,
            "sentiment": label,
            "pubdate": today - timedelta(days_ago),
        }
        for key, label in labels.items()
        for days_ago in (-1, 0, 7, 8, 30, 31)
    ]
    news_df = create_df(spark, NEWS_DATA, rows)
    assert collect_column(dashboards.sentiment_distribution(news_df), "cnt") == [2, 1]
    trend_days = collect_column(dashboards.daily_trend(news_df), "pubdate")
    assert trend_days == [today - timedelta(days_ago) for days_ago in (30, 8, 7, 0, -1)]
    assert collect_column(dashboards.top_stories(news_df), "place") == [1, 2, 3]
    for date_range in (ALL_DATES, DateRange(start=today), DateRange(end=today)):
        assert collect_column(
            dashboards.count_headlines_per_source(news_df, date_range), "headlines"
        ) == [2, 1]
    assert dashboards.count_headlines_per_source(
        news_df, DateRange(end=today - timedelta(32))
    ).isEmpty()


def test_cube_subtotals_count_distinct_keys_across_groups(spark):
    key_label_pairs = [("k", "positive"), ("k", None), ("other", None), (None, None)]
    rows = [
        {"unique_id": key, "source": "alpha", "sentiment": label}
        for key, label in key_label_pairs
    ]
    cube_df = dashboards.dashboard_cube(create_df(spark, NEWS_DATA, rows))
    by_sentiment_df = cube_df.filter("grain IN ('sentiment', 'total')")
    assert collect_sorted_tuples(
        by_sentiment_df, "grain", "sentiment", "cnt", "headlines"
    ) == [
        ("sentiment", "positive", 1, 1),
        ("sentiment", None, 3, 2),
        ("total", None, 4, 2),
    ]


def test_negative_spike_threshold_is_inclusive(spark):
    def make_daily_rows(days_ago, negative_count, neutral_count):
        labels = ["Negative"] * negative_count + ["neutral"] * neutral_count
        article = {"source": "alpha", "pubdate": DAY - timedelta(days_ago)}
        return [article | {"sentiment": label} for label in labels]

    history = make_daily_rows(15, 50, 0) + make_daily_rows(14, 2, 8)
    spikes_df = tone.negative_spikes(
        create_df(spark, NEWS_DATA, history + make_daily_rows(0, 3, 7))
    )
    assert collect_sorted_tuples(spikes_df, "source", "pubdate", "base_cnt") == [
        ("alpha", DAY, 10),
        (None, DAY, 10),
    ]
    assert tone.negative_spikes(
        create_df(spark, NEWS_DATA, history + make_daily_rows(0, 3, 8))
    ).isEmpty()


def test_tag_pairs_does_not_truncate_long_tag_lists(spark):
    def make_tags_field(*terms):
        return {"tags": [{"term": term} for term in terms]}

    entries_df = polls(
        spark,
        (
            timedelta(),
            "first",
            make_tags_field(*map(str, range(20_000)), "Rain", " sport"),
        ),
        (timedelta(), "second", make_tags_field("SPORT", "rain", "rain")),
        (timedelta(), "third", make_tags_field("rain")),
        (timedelta(), "untagged", make_tags_field("", None)),
    )
    assert [tuple(row) for row in topics.tag_pairs(entries_df).collect()] == [
        ("rain", "sport", 2, 3, 2, 1.0)
    ]


def test_dwell_session_splits_only_when_gap_exceeds_twelve_hours(spark):
    max_gap = timedelta(hours=12)
    offsets = [timedelta(), max_gap, 2 * max_gap + MICROSECOND]
    sessions_df = stories.article_dwell(
        polls(spark, *[(offset, "a", {}) for offset in offsets])
    )
    assert collect_sorted_tuples(sessions_df, "polls", "last_seen") == [
        (1, MORNING + offsets[2]),
        (2, MORNING + max_gap),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_headline_edits_are_numbered_across_time_buckets_and_include_reverts(spark):
    titles = {0: "A", 10: "A", 20: "B", 40: "B", 100: None, 110: None, 5000: "A"}
    entries_df = polls(
        spark,
        *[
            (timedelta(minutes=minute), titles[minute], {"id": "7"})
            for minute in titles
        ],
    )
    assert collect_sorted_tuples(
        stories.headline_edits(entries_df), "edit_no", "old_title", "new_title"
    ) == [
        (1, "A", "B"),
        (2, "B", None),
        (3, None, "A"),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_story_versions_matches_ids_and_links_transitively_and_ignores_placeholders(
    spark,
):
    chained_polls = [
        (
            timedelta(days=n),
            f"Take {n}",
            {"id": f"i{n // 2}", "link": f"x://h/{(n + 1) // 2}"},
        )
        for n in range(300)
    ]
    placeholder_polls = [
        (timedelta(), title, {"id": "0", "link": "https://h.example/"})
        for title in "ab"
    ]
    versions_df = stories.story_versions(
        polls(spark, *chained_polls, *placeholder_polls)
    )
    assert dict(versions_df.select("story_id", "versions").collect()) == {
        min(article_key(title, "alpha") for _, title, _ in chained_polls): 300,
        article_key("a", "alpha"): 1,
        article_key("b", "alpha"): 1,
    }


def test_source_is_stale_after_more_than_one_day(spark):
    now = utc(2024, 1, 30, 18)
    one_day = timedelta(days=1)
    load_times = {"fresh": now - one_day, "unlisted": now - one_day - MICROSECOND}
    news_df = create_df(
        spark,
        NEWS_DATA,
        [{"source": s, "load_date_time": load_times[s]} for s in load_times],
    )
    registry_df = create_df(
        spark, FEED_REGISTRY, [{"source": "fresh"}, {"source": "silent"}]
    )
    freshness_df = monitoring.source_freshness(registry_df, news_df, now)
    assert collect_sorted_tuples(freshness_df, "source", "registered", "state") == [
        ("fresh", True, "fresh"),
        ("silent", True, "never"),
        ("unlisted", False, "stale"),
    ]


def test_schedule_has_26_runs_from_1000_to_2230(spark):
    status_by_minute = {-1: 200, 0: 500, 1: 200, 779: None, 780: 200}
    attempts = [
        response(minute, status=status, fetched_at=MORNING + timedelta(minutes=minute))
        for minute, status in status_by_minute.items()
    ]
    registry_df = create_df(
        spark, FEED_REGISTRY, [{"source": "alpha"}, {"source": "silent"}]
    )
    end_of_day = utc(2024, 2, 7, 18, 29)
    report_df = monitoring.missed_runs(
        registry_df, create_df(spark, FEED_RESPONSES, attempts), end_of_day, days=1
    )
    count_columns = ("answered_runs", "failed_runs", "missed_runs", "unscheduled_runs")
    assert collect_sorted_tuples(report_df, "source", *count_columns) == [
        ("alpha", 1, 1, 24, 2),
        ("silent", 0, 0, 26, 0),
    ]


def test_missed_runs_counts_only_overdue_runs_within_reporting_period(spark):
    registry_df = create_df(spark, FEED_REGISTRY, [{"source": "alpha"}])
    responses_df = create_df(
        spark, FEED_RESPONSES, [response(1), response(2, fetched_at=utc(1970, 1, 1))]
    )

    def get_run_counts_after(minutes):
        report_df = monitoring.missed_runs(
            registry_df, responses_df, MORNING + timedelta(minutes=minutes), days=1
        )
        return collect_sorted_tuples(report_df, "answered_runs", "missed_runs")

    assert [get_run_counts_after(minutes) for minutes in (-60, 59, 60, 830)] == [
        [(0, 0)],
        [(1, 0)],
        [(1, 1)],
        [(1, 25)],
    ]
