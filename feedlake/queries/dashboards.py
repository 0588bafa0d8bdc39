"""Dashboard and analytics queries on the serving table, as of :data:`TODAY`."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.dates import ALL_DATES, DateRange
from feedlake.models.keywords import KeywordModel
from feedlake.reports import dashboards, publishers, sketches, tone, topics
from feedlake.session import new_scratch_path
from feedlake.sources.tables import read_table, write_table

TODAY = date(2024, 1, 30)

DATE_FILTERS = {
    "none": ALL_DATES,
    "day": DateRange(TODAY, TODAY),
    "range": DateRange(TODAY - timedelta(days=6), TODAY),
}

SKETCH_PERIODS = {
    "last_7": DateRange.since(7, TODAY),
    "last_30": DateRange.since(30, TODAY),
    "all": ALL_DATES,
}


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count today's articles by sentiment."""
    return dashboards.sentiment_distribution(_read_news(spark, data_dir), TODAY)


def headlines_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct headlines per source for each of :data:`DATE_FILTERS`."""
    counts = dashboards.count_headlines_per_source_by_period(
        _read_news(spark, data_dir), DATE_FILTERS
    )
    return counts.withColumnRenamed("period", "date_filter")


def top_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past week's top 50 positive and top 50 negative stories by confidence score."""
    return dashboards.top_stories(_read_news(spark, data_dir), today=TODAY)


def top_stories_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past week's top 5 positive and top 5 negative stories per source by confidence."""
    return dashboards.top_stories(
        _read_news(spark, data_dir), today=TODAY, k=5, per_source=True
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines per publication date over the last 30 days."""
    return dashboards.daily_trend(_read_news(spark, data_dir), TODAY)


def daily_sentiment_from_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment counts from polled entries using the keyword model."""
    entries = read_table(spark, data_dir, "feed_entries")
    return dashboards.daily_sentiment_counts(entries, KeywordModel())


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise a cube of counts by date, source and sentiment, with all subtotals."""
    cube = dashboards.dashboard_cube(_read_news(spark, data_dir))
    return write_table(cube, new_scratch_path(spark, "cube"))


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day net sentiment per source."""
    return tone.sentiment_trend(_read_news(spark, data_dir))


def negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when negative coverage spiked above the preceding two-week baseline."""
    return tone.negative_spikes(_read_news(spark, data_dir))


def headline_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that appear in at least 2% of positive, negative or neutral headlines."""
    return tone.headline_words(_read_news(spark, data_dir))


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's sentiment per topic with that of the other sources."""
    return topics.topic_sentiment(_read_news(spark, data_dir))


def trending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 10 topics by week-over-week increase in headlines."""
    return topics.trending_topics(_read_news(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag co-occurrence counts and lift for polled articles."""
    return topics.tag_pairs(read_table(spark, data_dir, "feed_entries"))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 authors per source by article count."""
    return publishers.top_authors(_read_news(spark, data_dir))


def publishing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and median ingestion lag per source and publication hour."""
    return publishers.publishing_hours(_read_news(spark, data_dir))


def syndicated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headlines published by multiple sources."""
    return publishers.syndicated_headlines(_read_news(spark, data_dir))


def approx_headlines_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate headline counts for :data:`SKETCH_PERIODS`."""
    daily_sketches = sketches.daily_headline_sketches(_read_news(spark, data_dir))
    stored_sketches = write_table(daily_sketches, new_scratch_path(spark, "sketches"))
    return sketches.estimate_headlines(stored_sketches, SKETCH_PERIODS)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the lag from publication to load."""
    return sketches.lag_quantiles(_read_news(spark, data_dir))


def _read_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_data")
