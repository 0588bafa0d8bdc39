"""Monitoring and audit queries for feeds, loads and story history."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.keys import with_article_key
from feedlake.reports import monitoring, quality, stories
from feedlake.sources.tables import read_table

AS_OF_TIME = datetime(2024, 1, 30, 18, tzinfo=UTC)
POLLS_CHECKED_AT = datetime(2024, 2, 14, 12, 10, tzinfo=UTC)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failures, retries, response time and volume per feed."""
    return monitoring.feed_health(read_table(spark, data_dir, "feed_responses"))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count past half-hourly runs that fetched no document, per registered feed and day."""
    registry = read_table(spark, data_dir, "feed_registry")
    responses = read_table(spark, data_dir, "feed_responses")
    return monitoring.missed_runs(registry, responses, POLLS_CHECKED_AT)


def scheduled_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows extracted, appended and skipped per half-hourly run and feed."""
    return monitoring.scheduled_load_counts(_read_entries(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed freshness at :data:`AS_OF_TIME` and flag unregistered sources."""
    registry = read_table(spark, data_dir, "feed_registry")
    return monitoring.source_freshness(
        registry, read_table(spark, data_dir, "news_data"), AS_OF_TIME
    )


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, title fallbacks and invalid dates in string-typed bronze, by source."""
    return quality.bronze_quality(read_table(spark, data_dir, "bronze_rows"))


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each feed's fields and when they were first and last seen."""
    return quality.field_drift(_read_entries(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's keys across polled entries, bronze and the serving table."""
    layers = {
        "feed": with_article_key(_read_entries(spark, data_dir)),
        "bronze": read_table(spark, data_dir, "bronze_rows"),
        "serving": read_table(spark, data_dir, "news_data"),
    }
    return quality.reconcile_layers(layers)


def reused_title_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headlines that a source reused for different links."""
    return stories.reused_titles(_read_entries(spark, data_dir))


def headline_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to an item's headline between polls."""
    return stories.headline_edits(_read_entries(spark, data_dir))


def article_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each article's dwell time and best position in its feed."""
    return stories.article_dwell(_read_entries(spark, data_dir))


def story_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each article key to the story it is a version of."""
    return stories.story_versions(_read_entries(spark, data_dir))


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_entries")
