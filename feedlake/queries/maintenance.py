"""Example runs of the jobs that migrate, merge, repair and inspect stored tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.dates import DateRange
from feedlake.plans import daily_summary, migration, upsert
from feedlake.plans.key_repair import repair_keys
from feedlake.plans.preview import preview
from feedlake.reports.monitoring import loads_per_day
from feedlake.schemas import BOOLEAN, KEY, NEWS_DATA
from feedlake.session import new_scratch_path
from feedlake.sources.layer import Layer, bronze_layer
from feedlake.sources.tables import read_table

LAST_WEEK = DateRange(date(2024, 1, 24), date(2024, 1, 30))

RECENT_POLLS_FROM = datetime(2024, 2, 11, tzinfo=UTC)

INCREMENTS = {
    "until-2023": DateRange(end=date(2023, 12, 31)),
    "early-2024": DateRange(date(2024, 1, 1), date(2024, 1, 23)),
    "latest": DateRange(start=date(2024, 1, 24)),
}


def bronze_text_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate string-typed bronze to the typed schema and return the migrated rows."""
    output_dir = new_scratch_path(spark, "migration")
    bronze = bronze_layer(spark, f"{output_dir}/bronze").with_fields(unreadable=BOOLEAN)
    quarantine = migration.list_quarantine_layer(spark, f"{output_dir}/unreadable")
    migration.migrate_text_bronze(
        read_table(spark, data_dir, "bronze_rows"), bronze, quarantine
    )
    text_columns = ("source", "title", "summary", "author")
    return bronze.read().select(
        *migration.ROW_KEY,
        "load_date",
        *text_columns,
        *migration.LIST_ELEMENT_SCHEMAS,
        "unreadable",
    )


def partition_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write serving rows partitioned by load date and summarise one week with partition pruning."""
    layer = Layer(
        spark, new_scratch_path(spark, "by-load-date"), NEWS_DATA, ("load_date",)
    )
    news = read_table(spark, data_dir, "news_data")
    layer.append_clustered(news, at_most=news.count())
    return loads_per_day(layer.read(LAST_WEEK))


def serving_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the serving table deduplicated by key, with each key's original row count."""
    output_dir = new_scratch_path(spark, "key-repair")
    news = read_table(spark, data_dir, "news_data")
    return repair_keys(news, f"{output_dir}/repaired", f"{output_dir}/dropped").select(
        KEY,
        "source",
        "title",
        "link",
        "pub_date",
        "load_date_time",
        "sentiment",
        "score",
        "copies",
    )


def article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the article table from bronze, then upsert recent polls, a late batch and a replay."""
    articles = upsert.article_table(spark, new_scratch_path(spark, "articles"))
    articles.commit(
        upsert.get_latest_from_bronze(read_table(spark, data_dir, "bronze_rows"))
    )
    entries = read_table(spark, data_dir, "feed_entries")
    is_recent = F.col("fetched_at") >= RECENT_POLLS_FROM
    for predicate in (is_recent, ~is_recent, is_recent):
        upsert.upsert_articles(
            upsert.get_latest_from_entries(entries.filter(predicate)), articles
        )
    return articles.read()


def daily_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary after merging three increments and replaying the last one."""
    summary = daily_summary.summary_table(
        spark, new_scratch_path(spark, "daily-summary")
    )
    news = read_table(spark, data_dir, "news_data")
    for name in (*INCREMENTS, "latest"):
        increment = news.filter(INCREMENTS[name].contains(F.col("load_date")))
        daily_summary.merge_increment(increment, name, summary)
    return daily_summary.read_summary(summary)


def unseen_entries_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polled entries and articles not yet in the serving table, per source."""
    entries = read_table(spark, data_dir, "feed_entries")
    return preview(entries, read_table(spark, data_dir, "news_data"))
